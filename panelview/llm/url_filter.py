"""Allow and block rules for URLs, tested with cascades of Bloom filters.

A rule names a host and the start of a path. Every URL has a few candidate
keys: each parent domain with each path start of a length that rules have. A
cascade answers exactly whether a key is listed: its first filter holds the
listed keys, the next one the unlisted keys of the corpus that the first lets
through, the third the listed keys that the second lets through, and so on
until a filter errs on none of the corpus's keys. Filters are small arrays that
Spark hands to every task, so judging a page needs no join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelview.llm.storage import stored

BITS_PER_KEY = 8
HASHES = 4
# A filter takes a byte a rule, and every task holds it. More rules than this are joined instead.
MOST_RULES = 100_000_000


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z in lower case) and ``path``; both empty without a ``://``."""
    place = F.coalesce(F.instr(F.col(url), "://"), F.lit(0))
    rest = F.when(place > 0, F.substr(F.col(url), place + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)})


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """All rule keys (host and path start joined) that would fit, the longest first, then the longest host."""
    labels = F.split(host, r"\.", -1)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]), lambda p: p.isNotNull()
    )
    keys = F.flatten(
        F.transform(
            parents,
            lambda h: F.transform(
                starts,
                lambda p: F.struct(
                    F.length(F.concat(h, p)).alias("size"), F.length(h).alias("host_size"), F.concat(h, p).alias("key")
                ),
            ),
        )
    )
    return F.transform(F.sort_array(keys, asc=False), lambda k: k["key"])


def _bit_places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + n), key), F.lit(bits)) for n in range(HASHES)]


class Cascade:
    """Exact membership of keys among ``listed``, for every key of ``universe``; both have one column, ``key``."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[tuple[DataFrame, int]] = []
        inside = listed.distinct()
        outside = universe.join(inside, "key", "left_anti")
        while not self.levels or not inside.isEmpty():
            self.levels.append(self._filter(inside, len(self.levels)))
            passed = self._bound(outside, len(self.levels) - 1).where(self._test(F.col("key"), len(self.levels) - 1))
            inside, outside = stored(passed.select("key"), "url-filter-errors"), inside

    def _filter(self, keys: DataFrame, level: int) -> tuple[DataFrame, int]:
        words = max(1, -(-keys.count() * BITS_PER_KEY // 64))
        place = F.explode(F.array(*_bit_places(F.col("key"), level, words * 64)))
        one = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
        full = keys.select(place.alias("place")).groupBy((F.col("place") / 64).cast("long").alias("id")).agg(F.bit_or(one).alias("bits"))
        every = keys.sparkSession.range(words).join(full, "id", "left")
        row = every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("w"))
        return stored(row.select(F.col("w.bits").alias("bits")), "url-filter"), words * 64

    def _bound(self, rows: DataFrame, *levels: int, name: str = "level") -> DataFrame:
        return rows.withColumns({f"{name}{n}": self.levels[n][0].scalar() for n in levels})

    def _test(self, key: Column, level: int, name: str = "level") -> Column:
        words, found = F.col(f"{name}{level}"), F.lit(True)
        for place in _bit_places(key, level, self.levels[level][1]):
            found = found & (F.getbit(F.get(words, (place / 64).cast("int")), (place % 64).cast("int")) == 1)
        return found

    def bound(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the filters as columns called after ``name``, for ``holds``."""
        return self._bound(rows, *range(len(self.levels)), name=name)

    def holds(self, key: Column, name: str) -> Column:
        """Whether ``key`` is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for n in reversed(range(len(self.levels))):
            answer = F.when(~self._test(key, n, name), F.lit(n % 2 == 1)).otherwise(answer)
        return answer


def joined_verdicts(seen: DataFrame, keys: DataFrame, candidates: Column, otherwise: str) -> DataFrame:
    """What the filters say, for rules too many to hand to every task: each host and path meets its rules in a join."""
    rules = keys.groupBy("key").agg(F.min(F.when(F.col("verdict") == "block", 0).otherwise(1)).alias("allowed"))
    addresses = seen.select("host", "path").distinct().select("host", "path", F.posexplode(candidates).alias("place", "key"))
    best = addresses.join(rules, "key").groupBy("host", "path").agg(F.min(F.struct("place", "key", "allowed")).alias("best"))
    verdict = F.when(F.col("best").isNull(), otherwise).when(F.col("best.allowed") == 0, "block").otherwise("allow")
    return seen.drop("rule", "verdict").join(best, ["host", "path"], "left").withColumns({"rule": F.col("best.key"), "verdict": verdict})


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``rules`` (host, path, verdict) fit their host and all its subdomains where
    the URL's path starts with the rule's. The longest fitting rule wins (of
    equally long ones that with the longer host; ``block`` where a key is listed
    with both verdicts) and ``rule`` is its host and path. A URL that no rule
    fits, or that is null or has no ``://``, gets a null rule and the verdict
    ``otherwise``. Rules with a null part are ignored. Columns of ``pages`` called
    host, path, rule or verdict are replaced.
    """
    keys = stored(
        rules.where("host is not null and path is not null and verdict is not null").select(
            F.concat("host", "path").alias("key"), F.length("path").alias("size"), "verdict"
        ),
        "url-rules",
    )
    # A path start can be as long as a URL at most, whatever the number of rules.
    lengths = sorted(r["size"] for r in keys.select("size").distinct().collect())
    seen = with_host_and_path(pages, url)
    if not lengths:
        return seen.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    candidates = candidate_keys(F.col("host"), F.col("path"), lengths)
    columns = [F.col(c) for c in seen.columns if c not in ("rule", "verdict")]
    if keys.count() > MOST_RULES:
        return joined_verdicts(seen, keys, candidates, otherwise).select(*columns, "rule", "verdict")
    universe = stored(seen.select("host", "path").distinct().select(F.explode(candidates).alias("key")).distinct(), "url-keys")
    listed = Cascade(keys.select("key"), universe)
    blocked = Cascade(keys.where("verdict = 'block'").select("key"), universe)
    bound = blocked.bound(listed.bound(seen.withColumn("_keys", candidates), "_listed"), "_blocked")
    judged = bound.withColumn("rule", F.get(F.filter("_keys", lambda k: listed.holds(k, "_listed")), F.lit(0)))
    verdict = F.when(F.col("rule").isNull(), otherwise).when(blocked.holds(F.col("rule"), "_blocked"), "block").otherwise("allow")
    return judged.select(*columns, "rule", verdict.alias("verdict"))
