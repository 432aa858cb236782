"""Personal data and secrets in texts, found by rules and by labelers that vote.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
Other tokens may be secrets too.  Several weak labelers vote on each: patterns
of known keys, lists of telling words, the words before it, and its make-up.
Expectation-maximisation over the counts of all vote combinations estimates
how reliable each labeler is, and a classifier of tokens learns from the
resulting probabilities.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm import logistic
from cashcast.llm.workspace import Workspace

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin where a run of digits begins, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        if domain := _DOMAIN.match(text, at + 1):
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
        if start < at:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then by place; kinds may overlap one another."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_small, m.groups()))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() < 40 else ""
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


_TOKEN = re.compile(r"""[^\s"'<>()\[\]{},;=:]+""")
_KEY = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_\w{20,}|sk[-_]\w{16,}|xox[a-z]-[\w-]{10,}|(?=[0-9a-f]*[0-9])(?=[0-9a-f]*[a-f])[0-9a-f]{16,}")
#: Words that introduce secrets and account numbers.
SECRET_WORDS = frozenset("password passwd pwd pass secret token key apikey api_key credential auth bearer pin".split())
#: Words that introduce harmless numbers.
PLAIN_WORDS = frozenset("version license chapter section page figure table volume vol no year since".split())
LABELERS = 4


def candidates(text: str) -> Iterator[tuple[int, int, tuple[int, ...], tuple[str, ...]]]:
    """Tokens that may be secrets: start, end, the labelers' votes (1 secret, -1 not, 0 silent) and features.

    These are tokens of six or more characters with a digit among them; words
    without digits, names and addresses are never taken for secrets.
    """
    before = ""
    for m in _TOKEN.finditer(text):
        token = m[0]
        if len(token) >= 6 and any("0" <= c <= "9" for c in token):
            digits = sum(c.isdigit() for c in token)
            letters = sum(c.isalpha() for c in token)
            word = before.lower().strip("._-")
            assigned = text[max(0, m.start() - 3) : m.start()].strip(" \"'") in ("=", ":")
            votes = (
                1 if _KEY.fullmatch(token) else 0,
                1 if word in SECRET_WORDS else -1 if word in PLAIN_WORDS else 0,
                1 if assigned else 0,
                1 if len(token) >= 14 and digits >= 3 and letters >= 3 else -1 if len(token) < 10 or not letters else 0,
            )
            features = (
                f"size{min(len(token), 40) // 4}",
                f"digits{8 * digits // len(token)}",
                f"letters{8 * letters // len(token)}",
                f"upper{4 * sum(c.isupper() for c in token) // len(token)}",
                f"other{min(4, len(token) - digits - letters)}",
                f"assigned{assigned}",
            )
            yield m.start(), m.end(), votes, features
        before = token


def _vote_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in _with_digits(batch.column("text")):
            counts.update((votes, features) for *_, votes, features in candidates(text))
    rows = list(counts.items())
    yield pa.RecordBatch.from_arrays(
        [pa.array([list(v) for (v, _), _ in rows], pa.list_(pa.int32())), pa.array([list(f) for (_, f), _ in rows], pa.list_(pa.string())), pa.array([n for _, n in rows], pa.int64())],
        ["votes", "features", "n"],
    )


def _with_digits(column: pa.Array) -> list[str]:
    column = pc.drop_null(column)
    return column.filter(pc.match_substring_regex(column, "[0-9]")).to_pylist()


def reliabilities(votes: np.ndarray, counts: np.ndarray, passes: int = 100) -> np.ndarray:
    """Probability of each vote combination being a secret, by expectation-maximisation.

    Each labeler has its own chances of each vote for secrets and for other
    tokens; they are estimated together with the share of secrets.
    """
    p = np.clip(0.5 + 0.3 * votes.sum(1), 0.05, 0.95)
    for _ in range(passes):
        odds = np.zeros(len(votes))
        weights = np.stack([counts * (1 - p), counts * p])
        share = weights.sum(1) + 1
        for j in range(votes.shape[1]):
            chance = np.stack([(weights * (votes[:, j] == v)).sum(1) + 0.5 for v in (-1, 0, 1)], 1)
            chance /= chance.sum(1, keepdims=True)
            odds += np.log(chance[1] / chance[0])[votes[:, j] + 1]
        p = 1 / (1 + np.exp(-np.clip(odds + np.log(share[1] / share[0]), -30, 30)))
    return p


class PersonalDataModel:
    """The rules, and the weights of the token classifier."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def spans(self, text: str) -> list[Span]:
        """All spans of a text: those of the rules, then secrets that overlap none of them."""
        found = rule_spans(text)
        taken = sorted(s[1:] for s in found)
        place = 0
        for start, end, _, features in candidates(text) if self.weights else ():
            while place < len(taken) and taken[place][1] <= start:
                place += 1
            if place < len(taken) and taken[place][0] < end:
                continue
            if sum(self.weights.get(f, 0.0) for f in (*features, "")) > 0:
                found.append((SECRET, start, end))
        return found

    def mask(self, text: str) -> str:
        """The text with each span replaced by its kind, such as ``<email>``."""
        out, done = [], 0
        for start, end, kind in sorted((a, -b, k) for k, a, b in self.spans(text)):
            if start >= done:
                out += [text[done:start], f"<{kind}>"]
            done = max(done, -end)
        return "".join([*out, text[done:]])

    def find(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, spans)`` per row of ``docs``: kind, start and end in characters; none for null texts."""
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text = batch.column("text")
                maybe = pc.fill_null(pc.match_substring_regex(text, "[0-9@]"), False).to_pylist()
                spans = [self.spans(text[i].as_py()) if hit else [] for i, hit in enumerate(maybe)]
                rows = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

        docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        return docs.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")

    def mask_texts(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the spans in ``text`` masked; all other columns stay as they are."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.schema.get_field_index("text")
                text = batch.column(at)
                hits = pc.fill_null(pc.match_substring_regex(text, "[0-9@]"), False)
                masked = pa.array([self.mask(t) for t in text.filter(hits).to_pylist()], text.type)
                yield batch.set_column(at, batch.schema.field(at), pc.replace_with_mask(text, hits, masked))

        return docs.mapInArrow(run, docs.schema)


def fit_personal_data(docs: DataFrame) -> PersonalDataModel:
    """Learn what secrets look like from all texts of ``docs``, without labels.

    The labelers' reliabilities come from the counts of all vote combinations
    (a few dozen).  The classifier then learns from every combination of token
    features, each with its share of likely secrets.  Features are coarse steps
    (:func:`candidates`), so their combinations are limited however many tokens there are.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "secrets")
    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_vote_counts, "votes array<int>, features array<string>, n long")
    counted = work.save(counted.groupBy("votes", "features").agg(F.sum("n").alias("n")), "counts")
    ballots = counted.groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").collect()
    if not ballots:
        work.drop("counts")
        return PersonalDataModel({})
    truth = reliabilities(np.array([r["votes"] for r in ballots]), np.array([r["n"] for r in ballots], float))
    likely = spark.createDataFrame([(r["votes"], float(p)) for r, p in zip(ballots, truth)], "votes array<int>, p double")
    share = F.sum(F.col("n") * F.col("p")) / F.sum("n")
    rows = counted.join(F.broadcast(likely), "votes").groupBy("features").agg(share.alias("p"), F.sum("n").alias("n")).orderBy("features").collect()
    work.drop("counts")
    names = {f: i for i, f in enumerate(sorted({f for r in rows for f in r["features"]}))}
    sizes = [len(r["features"]) for r in rows]
    weights = logistic.fit(
        np.repeat(np.arange(len(rows)), sizes), np.array([names[f] for r in rows for f in r["features"]]),
        np.array([r["p"] for r in rows]), len(names), weight=np.array([r["n"] for r in rows], float),
    )
    return PersonalDataModel({**{f: float(weights[i]) for f, i in names.items()}, "": float(weights[-1])})


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``base_sha256`` is a digest of the places that the fixed patterns find,
    ``spans`` lists these and the secrets as ``kind:start:end``.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = fit_personal_data(docs).find(docs)
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
