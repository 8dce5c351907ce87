"""SQL fragments for expressions too large to build with individual Column API calls."""


def name(column: str) -> str:
    """Quote a column name so that spaces and dots are treated literally."""
    return "`" + column.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a finite number as a Spark DOUBLE literal that round-trips exactly."""
    return f"{float(value)!r}D"
