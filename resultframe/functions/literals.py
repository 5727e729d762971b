"""Literal columns built from small Python collections."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Return an array or map as a single literal, which is far cheaper to build and plan than one per element."""
    return from_json(lit(json.dumps(value)), data_type)
