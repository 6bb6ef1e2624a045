"""Registry of the predefined queries, keyed by name."""

from inspect import getmembers, isfunction, signature

from forecourt.queries import analyses, audits, layers, loads, quality, replays

QUERIES = {
    name: query
    for module in (replays, loads, layers, audits, quality, analyses)
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__
    and not name.startswith("_")
    and "source_dir" in signature(query).parameters
}
