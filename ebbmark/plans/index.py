"""Registry of predefined queries, keyed by name."""

import inspect

from ebbmark.plans import (
    history,
    learning,
    loading,
    quality,
    research,
    run_log,
    streams,
    views,
    warehousing,
)

QUERIES = {
    name: function
    for module in (
        views,
        run_log,
        quality,
        history,
        research,
        loading,
        warehousing,
        streams,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
