"""Symbol helpers. A symbol is a market prefix plus a code, such as `sz000001`. Matching is exact and case-sensitive."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.columns import as_column, lookup

# Market prefixes keyed by the market id used in listings: Shenzhen, Shanghai and Beijing.
MARKETS = {0: "sz", 1: "sh", 2: "bj"}

# Code prefixes by security class and market.
CLASS_PREFIXES = {
    "stock": {
        "sh": "600 601 603 605 688 689",
        "sz": "000 001 002 003 300 301 302",
        "bj": "43 83 87 88 920",
    },
    "etf": {"sh": "50 51 52 53 56 58", "sz": "15 16 18"},
    "bstock": {"sh": "900", "sz": "20"},
    "index": {"sh": "000", "sz": "399", "bj": "899"},
    "block": {"sh": "880 881"},
}
ADJUSTED_CLASSES = ("stock", "etf")
TRADED_CLASSES = ("stock", "etf", "bstock")
THREE_DECIMAL_CLASSES = ("etf", "bstock")


def class_predicate_sql(classes: Iterable[str], symbol_col: str = "symbol") -> str:
    """Return the `in_classes` predicate as a SQL string, for use in views."""
    predicates = [
        f"{symbol_col} LIKE '{market}{prefix}%'"
        for name in classes
        for market, prefixes in CLASS_PREFIXES[name].items()
        for prefix in prefixes.split()
    ]
    return " OR ".join(predicates) or "false"


def in_classes(classes: Iterable[str], symbol_col: str = "symbol") -> Column:
    """Check whether a symbol belongs to any of `classes`. Plain prefix matches allow Parquet predicate pushdown."""
    return F.expr(class_predicate_sql(classes, symbol_col))


def symbol_class(symbol_col: str = "symbol") -> Column:
    """Classify a symbol as stock, etf, bstock, index, block or unknown."""
    return F.coalesce(
        *(F.when(in_classes([name], symbol_col), name) for name in CLASS_PREFIXES),
        F.lit("unknown"),
    )


def price_scale(symbol_col: str = "symbol") -> Column:
    """Return the number of integer price units per yuan: 1000 for funds and B shares, otherwise 100."""
    return F.when(in_classes(THREE_DECIMAL_CLASSES, symbol_col), 1000).otherwise(100)


def resolve_code(code: Column | str) -> Column:
    """Resolve a bare code to a symbol using the prefixes of traded securities, or null if no market matches."""
    code = as_column(code)

    def is_traded_in(market: str) -> Column:
        prefixes = [
            prefix
            for name in TRADED_CLASSES
            for prefix in CLASS_PREFIXES[name].get(market, "").split()
        ]
        return code.rlike(f"^({'|'.join(prefixes)})")

    return F.concat(
        F.coalesce(
            *(F.when(is_traded_in(market), market) for market in MARKETS.values())
        ),
        code,
    )


def market_symbol(
    market: Column | str = "market",
    code: Column | str = "code",
    default_market: str | None = None,
) -> Column:
    """Build a symbol from a market id and a code. An unknown market yields null unless `default_market` is set."""
    return F.concat(F.coalesce(lookup(market, MARKETS), F.lit(default_market)), code)
