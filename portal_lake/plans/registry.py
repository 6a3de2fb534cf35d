"""Registry mapping plan names to their functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from portal_lake.plans import (
    catalog,
    descriptors,
    downloads,
    indicators,
    publishing,
    records,
    refreshes,
    stage,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        publishing,
        refreshes,
        stage,
        downloads,
        descriptors,
        catalog,
        records,
        indicators,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
