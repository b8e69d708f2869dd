"""URL filter: rules for hosts and paths, and a classifier for the URLs that no rule covers.

A rule names the end of a host and the start of a path; it covers that host and its subdomains. Of
the rules that cover a URL, the longest decides. Every other URL is judged by a logistic regression
on hashed character n-grams of host and path, trained from a small table of labelled hosts. A weight
table of fixed size is all that the tasks need.

Odd input: a null URL, or one without ``://``, has an empty host and path and is judged by the
classifier like any other. Repeated rows are judged alike.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash.sources import tables

# Host end and path start -> verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Words that are common in the names of unwanted and of ordinary sites, and words that go with either.
UNWANTED = """
casino poker roulette jackpot slots betting bets lottery porn sex xxx adult escort webcam viagra pills pharmacy steroids
payday loans replica warez torrent keygen spam clickbait ads adserver banner popup tracker
""".split()
ORDINARY = """
library university museum garden weather kitchen travel music school hospital science railway bakery council forum
journal gazette recipes history theatre physics chemistry football tennis cycling hiking camera coffee bread river
mountain village market harbour station airport bridge forest winter summer morning letters writer poetry novel painting
gallery dance opera violin piano guitar software hardware support status mail calendar maps wiki archive records
statistics census budget election parliament court health dentist clinic physio plumber carpenter roofing tiles
furniture flowers pottery wool knitting fishing sailing rowing chess puzzle comics cinema radio podcast network
hotel camping island lighthouse vineyard orchard honey cheese butcher grocer florist tailor cobbler printing binding
mathematics biology geology weaving translation dictionary grammar alphabet handwriting adoption accounting trading addresses
""".split()
PATHS = ("/", "/index.html", "/en/about", "/page/2", "/article/1234", "/2024/05/", "/de/")
COMPANIONS = "online best shop club my hub zone daily".split()
BUCKETS = 1 << 14
BLOCK_FROM = 0.5
SIZES = (3, 4, 5)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A to Z lower-cased) and path of a URL."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def buckets(host: str, path: str) -> np.ndarray:
    """Hashed n-grams of host and path; the two never share a bucket by equal text."""
    grams = {mark + text[i : i + n] for mark, text in (("h", f".{host}."), ("p", f"{path}$")) for n in SIZES for i in range(len(text) - n + 1)}
    return np.fromiter((zlib.crc32(g.encode("utf-8", "replace")) % BUCKETS for g in grams), np.int64, len(grams))


def train(labelled: list[tuple[str, str, int]], rounds: int = 1000, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and intercept of the logistic regression for ``(host, path, 1 if unwanted)`` rows.

    Both labels count as much, however many rows they have.
    """
    rows = [buckets(host, path) for host, path, _ in labelled]
    y = np.array([label for *_, label in labelled], float)
    size = np.array([max(1, len(r)) for r in rows])
    at, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = 1 / np.sqrt(size)[owner]
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    weights, intercept = np.zeros(BUCKETS), 0.0
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(np.bincount(owner, weights[at] * value, len(rows)) + intercept)))
        slope = (p - y) * share
        weights -= 20 * (np.bincount(at, slope[owner] * value, BUCKETS) + penalty * weights)
        intercept -= 2 * slope.sum()
    return weights, float(intercept)


def labelled_hosts() -> list[tuple[str, str, int]]:
    """``(host, path, 1 if unwanted)``: each word alone, and before or behind each of its companions."""
    rows = [("", "", 0)]  # a missing address is no ground for blocking
    for label, words in ((1, UNWANTED), (0, ORDINARY)):
        for word in words:
            names = [word, *(f"{word}-{c}" for c in COMPANIONS[::2]), *(f"{c}{word}" for c in COMPANIONS[1::2])]
            rows += [(f"{name}.example", PATHS[(len(rows) + i) % len(PATHS)], label) for i, name in enumerate(names)]
    return rows


def default_model() -> tuple[np.ndarray, float]:
    """The model trained from all labelled hosts."""
    return train(labelled_hosts())


def judge(host: Column, path: Column, rules: dict[str, str], model: tuple[np.ndarray, float]) -> Column:
    """``struct<rule, verdict, unwanted>`` for a host and a path column."""
    ordered = sorted(((*split_url(f"http://{rule}"), rule) for rule in rules), key=lambda r: -len(r[2]))
    weights, intercept = model

    def covering(h: str, p: str) -> str | None:
        return next((rule for end, start, rule in ordered if (h == end or h.endswith("." + end)) and p.startswith(start)), None)

    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        rows = []
        for h, p in zip(hosts, paths):
            rule, grams = covering(h, p), buckets(h, p)
            chance = float(1 / (1 + np.exp(-(weights[grams].sum() / np.sqrt(max(1, len(grams))) + intercept))))
            rows.append((rule, rules[rule] if rule else "block" if chance >= BLOCK_FROM else "allow", chance))
        return pd.DataFrame(rows, columns=["rule", "verdict", "unwanted"])

    return F.pandas_udf(judged, "rule string, verdict string, unwanted double")(host, path)


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""

    def parts(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([split_url(u) for u in urls], columns=["host", "path"])

    pages = tables.read_input(spark, data_dir, "pages").select("page_id", F.pandas_udf(parts, "host string, path string")("url").alias("u"))
    judged = judge(F.col("u.host"), F.col("u.path"), RULES, default_model())
    return pages.select("page_id", "u.host", "u.path", judged.alias("j")).select("page_id", "host", "path", "j.*")
