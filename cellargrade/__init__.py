"""Predict wine quality grades from laboratory measurements with Spark."""

from cellargrade.errors import EmptyInputError, ModelNotFoundError
from cellargrade.layout import LABEL, WINE, Layout
from cellargrade.model import Model

__all__ = ["LABEL", "WINE", "EmptyInputError", "Layout", "Model", "ModelNotFoundError"]
