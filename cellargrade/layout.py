"""Sample file schema and the mapping from file headers to table column names."""

import re
from dataclasses import dataclass

LABEL = "label"
DELIMITER = ";"


def to_column_name(header: str) -> str:
    """Convert a file header to a column name, e.g. ``fixed acidity`` to ``fixed_acidity``."""
    return re.sub(r"\W+", "_", header.strip()).lower()


@dataclass(frozen=True)
class Layout:
    """File schema: numeric features followed by an integer label from 0 to ``max_grade``."""

    feature_headers: tuple[str, ...]
    label_header: str
    max_grade: int

    def __post_init__(self):
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(
                f"Headers must give distinct column names, not {self.columns}"
            )

    @property
    def headers(self) -> tuple[str, ...]:
        return (*self.feature_headers, self.label_header)

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(to_column_name(header) for header in self.feature_headers)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.features, LABEL)

    @property
    def n_classes(self) -> int:
        return self.max_grade + 1


# The header names of a laboratory's wine file, in file order.
WINE = Layout(
    feature_headers=(
        "fixed acidity",
        "volatile acidity",
        "citric acid",
        "residual sugar",
        "chlorides",
        "free sulfur dioxide",
        "total sulfur dioxide",
        "density",
        "pH",
        "sulphates",
        "alcohol",
    ),
    label_header="quality",
    max_grade=10,
)
