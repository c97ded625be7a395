"""Find secrets in texts by known formats and by how badly they compress.

Known formats are assignments to a sensitive name, access key ids and long
hexadecimal strings. Other strings near a sensitive word are judged by
novelty: a zstandard compressor is primed with common identifiers and with the
text around the candidate, and the bytes that the candidate adds to its output
say how little of it was to be expected. Names and paths cost few bytes, random
keys cost nearly their full entropy.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator
from itertools import accumulate
from operator import itemgetter

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from tasksmith.llm.shared import read

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# What every match of ASSIGN contains, in lower case.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
MIN_VALUE = 8
KINDS = ("assign", "access", "hex", "novel")

# Words that make a string beside them worth a closer look. The string must have MIN_RUN characters, as shorter ones
# hardly differ from names in what they add, be within REACH characters of the word, and is measured given CONTEXT
# characters on both sides.
SENSITIVE = re.compile(r"passw|passphrase|secret|token|key|auth|credential|private|bearer|cookie|session", re.I | re.A)
MIN_RUN = 16
RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RUN},}}")
# Keys mix digits or cases; plain long words do not.
MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
REACH = 48
# Sensitive words may overlap ("secretoken"), and only the first of two counts. Reading starts this far ahead of where words
# matter, which is more than such a chain can be long, so it finds the same words there as from the start of the text.
LEAD = 64
CONTEXT = 400
# Compressed bytes that a candidate must add per character: random keys of this length add 1, identifiers 0.5 to 0.75.
NOVELTY = 0.8
# From 64 characters on, zstandard also saves on strings that only use few different characters, however random.
SLICE = 63

# Identifiers and words that code, settings and logs are full of.
IDENTIFIERS = b"""access_key api_key api_token application authentication authorization aws_access_key_id
aws_secret_access_key background_color bearer_token cache_control certificate client_id client_secret
configuration connection_string content_length content_type created_at credentials database_password
description development environment example_password expires_at get_session_token github_token header
https://www.example.com/ index.html installation javascript keyboard localhost max_connections
monkey your_api_key_here password_hash primary_key private_key production public_key redirect_uri
refresh_token repository request_id response secret_key_base session_id session_token settings
static_files timestamp transaction_id undefined updated_at user_agent username validate_password version
ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789 xxxxxxxxxxxxxxxx ================ ----------------"""

SECRETS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())
                    .add("value", StringType()).add("added_bytes", DoubleType()))


def added_bytes(text: str, start: int, end: int, last: int) -> int:
    """Compressed bytes that ``text[start:end]`` adds, given the identifiers, the text before it and that after ``last``."""
    around = (text[max(0, start - CONTEXT):start] + text[last:last + CONTEXT]).encode("utf-8", "replace")
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + around, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=9, dict_data=primed, write_checksum=False, write_content_size=False)
    return len(compressor.compress(text[start:end].encode())) - len(compressor.compress(b""))


def run_costs(text: str, start: int, end: int) -> Callable[[int, int], float]:
    """What parts of the run ``text[start:end]`` add.

    Long runs are measured once, in slices. A long part is charged its share of
    them, so that a run with many parts costs no more than one with few.
    """
    slices = -(-(end - start) // SLICE)
    cuts = [start + (end - start) * i // slices for i in range(slices + 1)]
    totals: list[int] = []

    def up_to(place: int) -> float:
        i = min(bisect_right(cuts, place), slices) - 1
        return totals[i] + (totals[i + 1] - totals[i]) * (place - cuts[i]) / (cuts[i + 1] - cuts[i])

    def cost(first: int, last: int) -> float:
        if last - first <= SLICE:
            return added_bytes(text, first, last, last)
        if not totals:
            totals.extend(accumulate((added_bytes(text, a, b, end) for a, b in zip(cuts, cuts[1:])), initial=0))
        return up_to(last) - up_to(first)

    return cost


def candidates(text: str, runs: list[tuple[int, int]]) -> Iterator[tuple[tuple[int, int], tuple[int, int]]]:
    """Places of strings that could be keys and have a sensitive word within reach on either side, each with its run.

    Long strings with digits or mixed cases are rarer than text, so sensitive words are looked for only around them.
    """
    runs = [run for run in runs if MIXED.search(text, *run)]
    around = apart([(max(0, start - REACH - LEAD), end + REACH + LEAD) for start, end in runs])
    words = [m.span() for place in around for m in SENSITIVE.finditer(text, *place)]
    ends = [end for _, end in runs]
    mixed = [m.span() for run in runs for m in MIXED.finditer(text, *run)] if words else []
    for first, last in words:
        for start, end in runs[bisect_left(ends, first - REACH):bisect_right(runs, (last + REACH, len(text)))]:
            # A word inside a run parts it in two.
            for span in {(start, min(end, first)), (max(start, last), end)}:
                if span[1] - span[0] >= MIN_RUN:
                    i = bisect_left(mixed, span)
                    if i < len(mixed) and mixed[i][1] <= span[1]:
                        yield span, (start, end)


def apart(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The places that ``spans`` cover, in order, those that overlap as one."""
    covered: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if covered and start < covered[-1][1]:
            covered[-1] = covered[-1][0], max(end, covered[-1][1])
        else:
            covered.append((start, end))
    return covered


def find_in(text: str) -> list[dict]:
    """All secrets of a text by position; ``start`` and ``end`` count code points."""
    lowered = text.lower()
    found = []
    if any(name in lowered for name in NAMES):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    runs = [m.span() for m in RUN.finditer(text)]
    found += [("hex", *m.span()) for run in runs for m in HEX.finditer(text, *run)]
    taken, novel, costs = apart([(start, end) for _, start, end in found]), {}, {}
    # The longest first, as words that happen to stand in a key part it.
    for (start, end), run in sorted(set(candidates(text, runs)), key=lambda c: (c[0][0] - c[0][1], c)):
        at = bisect_right(taken, start, key=itemgetter(1))
        if at == len(taken) or taken[at][0] >= end:
            if run not in costs:
                costs[run] = run_costs(text, *run)
            if (cost := costs[run](start, end)) >= NOVELTY * (end - start):
                insort(taken, (start, end))
                novel[start, end] = cost
    found += [("novel", *span) for span in novel]
    return [{"kind": kind, "start": start, "end": end, "value": text[start:end], "added_bytes": novel.get((start, end)) if kind == "novel" else None}
            for start, kind, end in sorted(((s, k, e) for k, s, e in found), key=lambda x: (x[0], KINDS.index(x[1])))]


def secrets(text: Column) -> Column:
    """The secrets of a text with their kind, place, value and, for strings found by novelty, cost; null holds none."""

    @F.pandas_udf(SECRETS)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(find_in)

    return find(F.coalesce(text, F.lit("")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of each known format, a digest of those spans, and all spans."""
    docs = read(spark, root, "documents").select("doc_id", secrets(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return docs.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                       F.sha2(listed(F.filter("found", lambda s: s["kind"] != "novel")).cast("binary"), 256).alias("base_sha256"),
                       listed(F.col("found")).alias("spans"))
