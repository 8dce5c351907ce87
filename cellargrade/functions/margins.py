"""Model scoring as native column expressions that Spark can compile and prune."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellargrade.functions import sql
from cellargrade.model import Model


def compute_margins(model: Model) -> Column:
    """Compute an array of per-class margins from the model's feature columns.

    Reference the result twice in one projection so that subexpression elimination evaluates it once
    in a separate generated method. If inlined, it makes the whole-stage codegen method too large
    for the JVM to compile.
    """
    margin_exprs = []
    for intercept, weights in zip(model.intercepts, model.weights):
        products = [
            f"{sql.double(w)} * {sql.name(f)}" for w, f in zip(weights, model.features)
        ]
        margin_exprs.append(" + ".join([sql.double(intercept), *products]))
    return F.expr(f"array({', '.join(margin_exprs)})")


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of the array's maximum, breaking ties by lowest index."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def softmax_numerators_sql(
    margin_column: str, max_margin_column: str, n_classes: int
) -> list[str]:
    """Return SQL for each class's ``exp(margin - max_margin)``, shifted to prevent overflow."""
    margins = sql.name(margin_column)
    max_margin = sql.name(max_margin_column)
    return [f"exp(get({margins}, {k}) - {max_margin})" for k in range(n_classes)]
