"""Registry of named queries, used by the CLI and for query discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ringlink.queries import (
    cleaning,
    features,
    investigation,
    learning,
    legacy,
    linkage,
    monitoring,
    publishing,
    rings,
    scoring,
    streaming,
)

_QUERY_MODULES = (
    cleaning,
    features,
    linkage,
    rings,
    scoring,
    publishing,
    investigation,
    monitoring,
    legacy,
    learning,
    streaming,
)

NAMED_QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
