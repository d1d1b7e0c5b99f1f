"""Run a built-in query: ``python -m quaylog QUERY DATA_DIR [NAME=VALUE ...]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quaylog.queries import chat, ingest, kpi, layers, monitoring, reports, search, sla
from quaylog.session import build_session

Query = Callable[..., DataFrame]

_QUERY_MODULES = (ingest, layers, kpi, sla, chat, reports, search, monitoring)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in _QUERY_MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def parse_options(query: Query, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` query parameters as integers, comma-separated lists or strings."""
    _, _, *params = inspect.signature(query).parameters.values()
    defaults = {
        param.name: param.default for param in params if not callable(param.default)
    }
    options = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(f"{query.__name__} takes {list(defaults)}, not {name!r}")
        if isinstance(defaults[name], tuple):
            options[name] = value.split(",")
        else:
            options[name] = int(value) if isinstance(defaults[name], int) else value
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line and show or save its result."""
    queries = discover_queries()
    listing = (
        f"  {name:32}{query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    parser = argparse.ArgumentParser(
        prog="quaylog",
        epilog="\n".join(["queries:", *listing]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries, metavar="QUERY")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of the store's tables"
    )
    parser.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="the query's parameters"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    args = parser.parse_args(argv)
    try:
        options = parse_options(queries[args.query], args.options)
    except ValueError as error:
        parser.error(str(error))

    result_df = queries[args.query](build_session(), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
