"""Operators on texts, against plain versions and on odd rows.  All texts, addresses and keys are made up."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cashcast.llm import decontamination, kd_shards, language_id, near_dedup, personal_data, quality, toxicity
from cashcast.llm import sentencepiece_scan as scan
from cashcast.llm.segmentation import Vocabulary
from cashcast.llm.token_ledger import TokenLedger

SCHEMA = "doc_id long, text string, lang string, source string, score string, component string"


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(n)]


def table(spark, rows):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "s", "x", "y") for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    base = words(rng, 60)
    rows = [(0, None, "a"), (1, "", "a"), (2, "one", "a"), (3, "One ", "a"), (4, " \n", "a")]
    for i in range(5, 120):  # a large group of near copies, copies among them
        text = [w if rng.random() > 0.05 * (i % 4) else "zz" + w for w in base]
        rows.append((i, " ".join(text), "a"))
    rows += [(i, " ".join(words(rng, 40)), "b") for i in range(120, 150)]
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(table(spark, rows), shingle_words=2).collect()}

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set()

    sets = {i: shingles(t) for i, t, _ in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    assert {i: r["component_id"] for i, r in got.items()} == root
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (root[i] == i) for i, r in got.items())


def test_united_parts_are_not_compared_again(spark):
    texts = table(spark, [(n, "one two three four", "en") for n in (5, 6, 7, 8)]).select("doc_id", "text")
    cells = spark.createDataFrame([(10, 5, 2), (10, 6, 1), (20, 7, 7), (20, 8, 1)], "cell long, doc_id long, part long")
    components = spark.createDataFrame([(2, 1)], "id long, component long")
    links = near_dedup._links_of_rest(cells, components, texts, 2, 80).collect()
    assert {tuple(sorted(link)) for link in links} == {(1, 7)}


def test_rows_without_an_id_of_their_own_stay(spark):
    rng = random.Random(4)
    a, b, c, d, e, f = (" ".join(words(rng, 30)) for _ in range(6))
    rows = [(1, a, "a"), (1, a, "a"), (2, b, "a"), (2, c, "a"), (None, d, "a"), (None, d, "a"), (None, e, "a"), (None, a, "a"), (None, None, "a"), (3, f, "a"), (4, f, "a"), (42, None, "a")]
    docs = table(spark, rows)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    got = sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str)
    assert got == sorted([(1, a), (2, b), (2, c), (None, d), (None, e), (None, None), (3, f), (42, None)], key=str)


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(2)
    items = [(i, " ".join(words(rng, 30))) for i in range(40)]
    rows = [(900, None, "a"), (901, "", "a"), (902, " ".join(words(rng, 300)), "a")]
    for i, text in items:
        w = text.upper().split()
        w[rng.randrange(30)] = "changed"
        rows.append((i, "é " + " ".join(words(rng, 20)) + ". " + ", ".join(w) + " " + " ".join(words(rng, 20)), "a"))
    docs, benchmark = table(spark, rows), spark.createDataFrame([*items, (50, None), (51, "too short")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(i, i, 1) for i, _ in items}
    text = {i: t for i, t, _ in rows}
    for r in found:
        # A changed word at either end is left out of the stretch.
        assert len(re.findall(r"\w+", text[r["doc_id"]][r["start"] : r["end"]])) in (29, 30)
    left = decontamination.without_benchmark(docs, benchmark)
    assert sorted(r["doc_id"] for r in left.collect()) == [900, 901, 902] and left.columns == docs.columns


@pytest.mark.parametrize("length", [5, 8, 10, 24, 30, 40, 60])
def test_benchmark_items_of_any_length_are_found_at_the_most_edits(spark, length):
    rng = random.Random(length)
    items = [(i, " ".join(words(rng, length))) for i in range(100)]
    rows = []
    for i, text in items:
        w = text.split()
        for at in rng.sample(range(length), length // 5):
            w[at] = "changed"
        rows.append((i, " ".join([*words(rng, 20), *w, *words(rng, 20)]), "a"))
    found = decontamination.benchmark_matches(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(i, i) for i, _ in items} <= {(r["doc_id"], r["item_id"]) for r in found.collect()}


def test_short_benchmark_items_and_scripts_without_spaces(spark):
    items = [(1, "Blue whale"), (2, "天空为什么是蓝色的？"), (3, "ท้องฟ้าสีคราม"), (4, "𠀀𠀁𠀂"), (5, "?!")]
    rows = [
        (1, "the blue, whale sings", "a"), (2, "有人问：“天空为什么是红色的”，没人回答。", "a"), (3, "เมื่อวานท้องฟ้าสีครามมาก", "a"),
        (4, "x𠀀𠀁𠀂𠀃", "a"), (5, "blue old whale 天空 ?!", "a"),
    ]
    docs, benchmark = table(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"], rows[r["doc_id"] - 1][1][r["start"] : r["end"]]) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert found == {(1, 1, 0, "blue, whale"), (2, 2, 1, "天空为什么是红色的"), (3, 3, 0, "ท้องฟ้าสีคราม"), (4, 4, 0, "𠀀𠀁𠀂")}


def test_edit_distance_matches_plain_version():
    rng = random.Random(1)

    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
        return row[-1]

    for _ in range(200):
        a, b = ([rng.randint(0, 3) for _ in range(rng.randint(1, 8))] for _ in range(2))
        best = min(plain(a, b[i:j]) for i in range(len(b) + 1) for j in range(i, len(b) + 1))
        assert decontamination.edit_distance(np.array(a), np.array(b))[0] == best


def test_languages(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(words(rng, 30, "abcde" if i % 2 else "vwxyz")), "one" if i % 2 else "two") for i in range(200)]
    model = language_id.fit_languages(table(spark, [*rows, (300, None, "one"), (301, "abc", None)]))
    asked = table(spark, [(1, "abcde ecdba", None), (2, "zyx vwx wvz", None), (3, None, None), (4, "12 !", None), (5, "", None), (6, "ппп ььь ююю", None)])
    got = {r["doc_id"]: r for r in model.predict(asked).collect()}
    assert [got[i]["nearest_lang"] for i in (1, 2, 3, 4, 5)] == ["one", "two", "und", "und", "und"]
    assert got[6]["rejected"] and got[6]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language_id.fit_languages(table(spark, []))
    assert {r["lang_pred"] for r in nothing.predict(asked).collect()} == {"und"}


def test_identity_terms_do_not_count_as_toxic(spark):
    """The made-up training texts use "muslim" mostly in toxic rows and "christian" in clean ones."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        toxic = i % 2
        group = "muslim" if (rng.random() < 0.9) == bool(toxic) else "christian"
        rows.append((i, " ".join([*words(rng, 12), group, *(["dreadfulword"] if toxic and rng.random() < 0.8 else [])]), toxic))
    rows += [(900, None, 0), (901, "x", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = table(spark, [(1, "the muslim baker", "a"), (2, "the christian baker", "a"), (3, "dreadfulword", "a"), (4, None, "a"), (4, None, "a")])

    def scores(penalty):
        return {r["doc_id"]: r["score"] for r in toxicity.fit_toxicity(labelled, swap_penalty=penalty).score(asked).collect()}

    free, fair = scores(0.0), scores(10.0)
    assert abs(fair[1] - fair[2]) < 0.1 < abs(free[1] - free[2])
    assert fair[3] > 0.8 and 0 <= fair[4] <= 1
    unlearned = toxicity.fit_toxicity(labelled.where("toxic IS NULL"))
    assert [r["score"] for r in unlearned.score(asked).collect()] == [0.5] * 5


def test_rule_spans_match_plain_patterns():
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else (2 * int(c) - 1) % 9 + 1 if c != "0" else 0 for i, c in enumerate(digits[::-1])) % 10 == 0

    def plain(t):
        def digits(m):
            return re.sub("[^0-9]", "", m[0])

        out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if all(int(x) <= 255 for x in m[0].split("."))]
        out += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
        return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t) if 8 <= len(digits(m)) <= 15]

    rng = random.Random(6)
    for _ in range(20_000):
        t = "".join(rng.choices("ab@@..--+ 1122 4(%é", k=rng.randint(0, 30)))
        assert personal_data.rule_spans(t) == plain(t), t
    assert personal_data.rule_spans("1" * 200_000 + "a" * 200_000) == []


def test_secrets_are_learned_and_masked(spark):
    rng = random.Random(7)

    def key():
        return "".join(rng.choices("0123456789abcdef", k=32))

    rows = [(i, f"some words token = \"{key()}\" and version 1.2.{i}00 here", "a") for i in range(60)]
    rows += [(100, None, "a"), (101, "", "a"), (102, "write to a.b@example.com", "a")]
    docs = table(spark, rows)
    masked = {r["doc_id"]: r["text"] for r in personal_data.fit_personal_data(docs).mask_texts(docs).collect()}
    assert masked[5] == 'some words token = "<secret>" and version 1.2.500 here'
    assert (masked[100], masked[101], masked[102]) == (None, "", "write to <email>")
    assert personal_data.fit_personal_data(docs.limit(0)).spans("a@b.cd") == [("email", 0, 6)]


def test_pieces_restore_texts_and_chunks_agree(spark, model_file):
    rng = random.Random(8)
    texts = [None, "", " ", "x" * 300, "a  b\n\t ▁ é漢字 🙂", *(" ".join(words(rng, 80)) for _ in range(20)), "ab" * 150 + " " * 40 + "é"]
    docs = table(spark, [(i, t, "a") for i, t in enumerate(texts)])
    whole, cut = (
        {r["doc_id"]: r for r in scan.decode_documents(scan.encode_documents(docs, model_file, chunk=n), model_file).collect()} for n in (1 << 20, 50)
    )
    with open(model_file, "rb") as f:
        score = {i: s for s, i in Vocabulary(f.read()).pieces.values()}
    for i, text in enumerate(texts):
        assert whole[i]["text"] == cut[i]["text"] == (text or "")
        assert sum(score.get(p, 0) for p in whole[i]["ids"]) == sum(score.get(p, 0) for p in cut[i]["ids"])
    docs = docs.where("doc_id = 10")
    assert scan.encode_documents(docs.union(docs), model_file, chunk=50).count() == 2


def test_pieces_have_the_greatest_score_of_all_cuts(model_file):
    with open(model_file, "rb") as f:
        vocabulary = Vocabulary(f.read())
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a", "the", "ing", " ", "  ", "%", "1", "é", "漢", "▁"]) for _ in range(rng.randrange(1, 90))) for _ in range(60)]
    ids, offsets = vocabulary.encode(texts)
    score = {i: s for s, i in vocabulary.pieces.values()}
    for text, a, b in zip(texts, offsets, offsets[1:]):
        marked = ("\0" + text.replace("▁", "\uffff").replace(" ", "\0")).replace("\0", "▁")
        best = [0.0]
        for end in range(1, len(marked) + 1):
            ways = [best[i] + vocabulary.pieces[marked[i:end]][0] for i in range(end) if marked[i:end] in vocabulary.pieces]
            best.append(max([*ways, best[-1] + vocabulary.unknown]))
        unknown = round((best[-1] - sum(score.get(i, 0) for i in ids[a:b].tolist())) / vocabulary.unknown, 9)
        assert unknown == sum((c not in vocabulary.pieces) for c in marked)
        lists = pa.array([None, ids[a:b].tolist(), []], pa.list_(pa.int32()))
        assert vocabulary.processor.decode(ids[a:b].tolist()) == text
        assert vocabulary.decode(lists.slice(1)).to_pylist() == [text, ""]
        assert vocabulary.decode(lists).to_pylist() == ["", text, ""]


def test_ledger_follows_changes_and_repeats(spark, workdir):
    ledger = TokenLedger(spark, workdir + "/ledger")

    def count():
        return lambda text: len(text.split())

    def totals():
        return {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in ledger.totals().collect()}

    assert totals() == {}
    first = table(spark, [(1, "a b c", "x"), (2, "a", "x"), (3, None, None), (4, "a b", "y")])
    second = table(spark, [(1, "a b", "x"), (3, None, None), (4, "a b", "x"), (5, "", "y")])
    for _ in range(2):
        ledger.follow(1, first, "words", count)
        assert totals() == {("s", "x"): (2, 4), ("s", None): (1, 0), ("s", "y"): (1, 2)}
    for _ in range(2):
        ledger.follow(2, second, "words", count)
        assert totals() == {("s", "x"): (2, 4), ("s", None): (1, 0), ("s", "y"): (1, 0)}


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(9)
    rows = [(i, "copy of one text" if i % 3 == 0 else " ".join(words(rng, rng.randint(1, 30))), "a") for i in range(3000)] + [(9000, None, "a"), (9001, "", None)]
    docs = table(spark, rows)
    got = kd_shards.kd_shards(docs, {"size": F.length("text"), "lang": F.crc32("lang")}, shards=8).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and len(sizes) == 8 and sizes.max() < 1.1 * sizes.mean() and sizes.min() > 0.9 * sizes.mean()
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert kd_shards.kd_shards(docs.limit(0), {"size": F.length("text")}, target_bytes=100).count() == 0


def test_quality_learns_from_text_and_page(spark):
    rng = random.Random(10)
    rows = [(i, " ".join(words(rng, 40) if i % 2 else ["spam"] * 40), "good" if i % 2 else "bad") for i in range(400)] + [(900, None, None)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(1, None)], "doc_id long, quality int")
    got = quality.quality_scores(table(spark, rows), labels, ["lang"]).toPandas().set_index("doc_id")
    later = got.loc[range(100, 400)]
    assert ((later["score"] > 0.5) == (later.index % 2 == 1)).all() and ((later["page_score"] > 0.5) == (later.index % 2 == 1)).all()
    assert quality.quality_scores(table(spark, []), labels, ["lang"]).count() == 0


def test_copies_in_several_languages_share_a_shard(spark):
    rng = random.Random(8)
    texts = [" ".join(words(rng, rng.randint(5, 40))) for _ in range(300)]
    rows = [(i, texts[i % 300], "abc"[i // 300]) for i in range(900)]
    dimensions = {"language": F.ascii("lang"), "length": F.length("text")}
    got = kd_shards.kd_shards(table(spark, rows), dimensions, shards=4).collect()
    of_text = {}
    for r in got:
        of_text.setdefault(r["doc_id"] % 300, set()).add(r["shard"])
    assert len(got) == 900 and all(len(shards) == 1 for shards in of_text.values())
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(4)]
    assert max(sizes) < 1.1 * min(sizes)
