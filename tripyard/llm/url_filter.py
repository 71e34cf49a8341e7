"""Verdicts on URLs: host and path rules first, then a comparison of two character models.

URLs that a rule allows or blocks are the examples. A variable-order Markov model
of bytes is fitted to each kind: a byte's chance after its last four bytes is
smoothed with its chance after the last three, and so on. A URL without a rule is
allowed if the model of allowed URLs explains it better, by a limit on the
difference in log-likelihood for each byte. That limit is set on examples that the
models haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.frames import read_table, text_pieces
from tripyard.llm.word_hashes import mix, text_bytes

# A rule holds for a host and its subdomains where the path starts as the rule's does.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

ORDERS = 5  # contexts of 0 to 4 bytes
SLOTS = 1 << 18
SMOOTHING = 4.0  # how many sightings the shorter context's chance weighs
BINS, WIDEST = 400, 4.0  # calibration histogram over differences from -WIDEST to WIDEST


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The parts after the first ``://``; both empty without one. A-Z in the host become a-z."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        own_host, _, start = rule.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(f"/{start}")
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _slots(urls: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Where each URL ends among all bytes and, for each order, the slots of every byte's context and of both."""
    data, ends = text_bytes(pc.binary_join_element_wise(urls, "\n", ""))
    byte = data.astype(np.uint64) + np.uint64(1)
    place = np.arange(len(data)) - np.repeat(ends[:-1], np.diff(ends))
    context, found = np.zeros(len(data), np.uint64), []
    for order in range(ORDERS):
        if order:
            before = np.zeros(len(data), np.uint64)
            before[order:] = byte[: len(data) - order]
            context = mix(context * np.uint64(257) + np.where(place >= order, before, 0) + np.uint64(order))
        both = mix(context + byte * np.uint64(0x9E3779B97F4A7C15))
        found.append(tuple((x & np.uint64(SLOTS - 1)).astype(np.int64) for x in (mix(~context), both)))
    return ends, found


def _counts(urls: DataFrame) -> np.ndarray:
    """How often each slot occurs in allowed and in blocked URLs; at most 2 * SLOTS rows reach the driver."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * SLOTS, np.int64)
        for piece in text_pieces(rows, "url"):
            ends, slots = _slots(piece.column("url"))
            kind = np.repeat(piece.column("allowed").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(ends))
            for pair in slots:
                for x in pair:
                    total += np.bincount(x + kind * SLOTS, minlength=2 * SLOTS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["slot", "n"])

    rows = urls.mapInArrow(batches, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * SLOTS)
    counts[rows.column("slot").to_numpy()] = rows.column("n").to_numpy()
    return counts.reshape(2, SLOTS)


def _differences(urls: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Log-likelihood as an allowed URL less that as a blocked one, for each byte on average."""
    ends, slots = _slots(urls)
    logs = []
    for seen in counts:
        chance = np.full(ends[-1], 1 / 256)
        for context, both in slots:
            chance = (np.minimum(seen[both], seen[context]) + SMOOTHING * chance) / (seen[context] + SMOOTHING)
        logs.append(np.log(chance))
    running = np.concatenate([[0], np.cumsum(logs[1] - logs[0])])
    return np.diff(running[ends]) / np.diff(ends)


def _compared(urls: DataFrame, counts: np.ndarray) -> DataFrame:
    """The rows with their ``difference``; a null URL counts as empty."""
    shared = urls.sparkSession.sparkContext.broadcast(counts)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(rows, "_text"):
            found = pa.array(_differences(piece.column("_text"), shared.value))
            yield pa.RecordBatch.from_arrays([*piece.columns[:-1], found], [*piece.schema.names[:-1], "difference"])

    schema = urls.withColumn("difference", F.lit(0.0)).schema
    return urls.withColumn("_text", F.col("url")).mapInArrow(batches, schema)


def _limit(examples: DataFrame, counts: np.ndarray) -> float:
    """The difference that parts allowed from blocked examples with the least mean error of both kinds."""
    at = F.least(F.greatest(F.floor((F.col("difference") + WIDEST) * BINS / (2 * WIDEST)), F.lit(0)), F.lit(BINS - 1))
    bins = np.zeros((2, BINS))
    for row in _compared(examples, counts).groupBy("allowed", at.alias("bin")).count().collect():
        bins[int(row.allowed), row.bin] = row["count"]
    if not bins.sum(axis=1).all():
        return 0.0
    below = np.hstack([np.zeros((2, 1)), np.cumsum(bins / bins.sum(axis=1, keepdims=True), axis=1)])
    error = below[1] + 1 - below[0]
    best = np.flatnonzero(error <= error.min() + 1e-12)
    return float(best.mean() * 2 * WIDEST / BINS - WIDEST)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``difference`` for each row.

    ``rule`` is null where none fits; the models then give the verdict. A fifth of the
    URLs with a rule, chosen by a hash, sets the limit and trains nothing. A null URL, or one
    without ``://``, has an empty host and path. Without examples of both kinds every URL
    without a rule is allowed. Columns other than the id and the URL are not read.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url").withColumn("host", host).withColumn("path", path)
    urls = urls.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdicts = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()))
    urls = urls.withColumn("ruled", verdicts)
    examples = urls.filter("ruled is not null").select("url", (F.col("ruled") == "allow").alias("allowed"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    counts = _counts(examples.filter(~held_out))
    both = bool(counts.any(axis=1).all())
    limit = _limit(examples.filter(held_out), counts) if both else -np.inf
    modelled = F.when(F.col("difference") >= F.lit(float(limit)), "allow").otherwise("block")
    return _compared(urls, counts).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", modelled).alias("verdict"), "difference")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the URL of every crawled page."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
