"""Judges page addresses by a list of sites and paths, with a blocked Bloom filter in front.

An address is looked up under every parent domain of its host and every leading part of its
path. Nearly all of these keys are not listed; the filter, one short block of bits per key,
stops them. Possible hits go on to an exact hash join with the list, which removes false
positives, so the filter's fixed size never changes a verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.bloom import key_filter


def split_url(url: str) -> dict[str, str]:
    """SQL for host and path of an address: lower-cased host, path without query; else both empty."""
    rest = f"coalesce(IF(instr({url}, '://') > 0, substring({url}, instr({url}, '://') + 3), ''), '')"
    host = f"regexp_extract({rest}, '^([^/?#]*)', 1)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return {"host": f"translate({host}, '{upper}', '{lower}')", "path": f"regexp_extract({rest}, '^[^/?#]*([^?#]*)', 1)"}


def _lookup_keys(domains: int, folders: int, length: int) -> str:
    """SQL for all keys under which an address may be listed: parent domains times leading paths.

    Another key, ending in ``?``, stands for the address as a whole. Keys of more domains, folders or
    characters than any listed entry has are not made, so a very long address costs no more than another.
    """
    split_host = "split(host, '[.]')"
    names = f"transform(sequence(greatest(1, size({split_host}) - {domains - 1}), size({split_host})), i -> array_join(slice({split_host}, i, {domains}), '.'))"
    leading = f"transform(sequence(0, least(size(split(path, '/')) - 1, {folders})), i -> IF(i = 0, '', array_join(slice(split(path, '/'), 1, i), '/') || '/'))"
    paths = f"IF(length(path) <= {length}, array_append({leading}, path), {leading})"
    whole = f"filter(array(host || path || '?'), k -> length(k) <= {length})"
    return f"array_distinct(concat(flatten(transform({names}, n -> transform({paths}, p -> n || p))), {whole}))"


def thin_addresses(pages: DataFrame, min_words: int, url: str = "url", html: str = "html") -> DataFrame:
    """Addresses, as entries for `judge_urls`, whose pages never held ``min_words`` words or more.

    One row ``entry`` per address, whatever its query; each stands for that address alone. Words are
    what white space separates once scripts, styles and tags are gone. A null page has no words.
    An unclosed script or tag runs to the page's end. Rows whose address is null or has no host are
    left out.
    """
    parts = split_url(f"`{url}`")
    shown = f"regexp_replace(coalesce(`{html}`, ''), '(?is)<(script|style)\\\\b.*?(</\\\\1>|\\\\z)|<[a-z/!?][^>]*(>|\\\\z)', ' ')"
    counted = pages.selectExpr(*(f"{e} AS {c}" for c, e in parts.items()), f"regexp_count({shown}, '\\\\S+') AS n_words")
    most = counted.filter("host <> ''").groupBy("host", "path").agg(F.max("n_words").alias("n_words"))
    return most.filter(F.col("n_words") < min_words).selectExpr("host || path || '?' AS entry")


def judge_urls(pages: DataFrame, listed: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``listed`` holds one entry per row: ``entry`` (a host and the start of a path, as in
    ``example.com/en/``), ``verdict`` and ``rank``. An entry fits its host and all
    subdomains, and every path that begins with its own up to a slash or as a whole; one that
    ends in ``?`` fits only that very host and path. Among fitting entries the one of the
    least rank wins, then the longest, then the one with the longer host. ``rule`` and ``verdict`` are null and ``default`` where none fits.
    Each distinct address is judged once. A null address, or one without ``://``, has an
    empty host and path. Columns of ``pages`` with these four names are replaced.
    """
    given = pages.drop(*(c for c in ("host", "path", "rule", "verdict") if c != url))
    parts = split_url(f"`{url}`")
    pages = given.select("*", *(F.expr(e).alias(c) for c, e in parts.items()))
    entries = listed.select(F.col("entry").alias("key"), "verdict", "rank").filter("key IS NOT NULL").distinct()
    wide = "FILTER (WHERE NOT endswith(key, '?'))"
    longest = entries.agg(
        F.expr(f"max(size(split(split(key, '/')[0], '[.]'))) {wide}"), F.expr(f"max(size(split(key, '/'))) {wide} - 1"), F.max(F.length("key"))
    ).first()
    keys = pages.select("host", "path").distinct().selectExpr("host", "path", f"explode({_lookup_keys(*(n or 1 for n in longest))}) AS key")
    possible = key_filter(entries, "key").possible(keys)
    best = "max_by(struct(key AS rule, verdict), struct(-rank, length(key), instr(key || '/', '/'), key))"
    decided = possible.join(entries, "key").groupBy("host", "path").agg(F.expr(best).alias("found"))
    columns = [F.col(f"`{c}`") for c in given.columns]
    return pages.join(decided, ["host", "path"], "left").select(
        *columns, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict")
    )
