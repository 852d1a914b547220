"""Registry of predefined queries by name, used by the CLI."""

import inspect

from shelfrank.queries import comparing, popularity

QUERIES = {
    name: function
    for module in (
        popularity,
        comparing,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
