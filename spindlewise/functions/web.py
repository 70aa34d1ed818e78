"""URL parts by text rules: host, path and named query parameters.

Ports and fragments stay, nothing is percent-decoded, and a parameter name
also matches at the end of a longer name (so 'ref=' matches 'xref=').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme prefixes stripped before reading the host, and before reading the path.
HOST_SCHEMES = ["android-app://", "http://", "https://"]
PATH_SCHEMES = ["http://", "https://"]


def _strip(c: Column, schemes: list[str]) -> Column:
    for s in schemes:
        c = F.replace(c, F.lit(s), F.lit(""))
    return c


def url_host(url) -> Column:
    u = _strip(F.col(url) if isinstance(url, str) else url, HOST_SCHEMES)
    return F.substring_index(F.substring_index(u, "/", 1), "?", 1)


def url_path(url) -> Column:
    u = _strip(F.col(url) if isinstance(url, str) else url, PATH_SCHEMES)
    slash, query = F.instr(u, "/"), F.instr(u, "?")
    s = F.when(slash > 0, slash).otherwise(query - 1)
    rest = F.when(s < 1, u).otherwise(F.substring(u, s + 1, F.length(u) + 1))
    return F.substring_index(rest, "?", 1)


def url_parameter(url, name: str) -> Column:
    u = F.col(url) if isinstance(url, str) else url
    mark = name + "="
    pos = F.instr(u, mark)
    value = F.substring_index(F.substring(u, pos + len(mark), F.length(u) + 1), "&", 1)
    return F.when(pos > 0, F.nullif(value, F.lit("")))
