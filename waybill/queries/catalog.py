"""Registry of all predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect

from waybill.queries import (
    analytics,
    events,
    predictions,
    quality,
    reports,
    storage,
    synthesis,
    warehouse,
)

QUERIES = {
    name: function
    for module in (
        analytics,
        events,
        predictions,
        quality,
        reports,
        storage,
        synthesis,
        warehouse,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
