"""Text operators against plain versions of the same definition, on small made-up texts with odd rows."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelview.llm import fingerprints, packing, quality, sampling, simhash, templates
from panelview.llm.word_tokens import word_tokens

WORDS = "river stone light cloud paper green seven quiet north table glass winter music garden silver".split()
SCHEMA = "doc_id long, text string, component_id string"


def prose(seed: int, words: int) -> str:
    """Made-up text."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, near copies, null, empty, one long text, a repeated row and a null id; one clashing column."""
    base = prose(1, 400)
    rows = [
        (1, base), (2, base), (3, base.replace("river", "rivers", 1)), (4, prose(4, 300)), (5, None), (6, ""), (7, " \n\t"),
        (8, prose(8, 9000)), (9, "two words"), (9, "two words"), (None, base), (10, "naïve ▁ café  日本\x00 [INST]\n"),
    ]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_simhash_groups_match_brute_force(docs):
    from xxhash import xxh64_intdigest

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    rows = simhash.near_duplicates(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id}
    want = {i: plain(t) for i, t in texts.items()}
    group = {i: i for i in want}
    for _ in want:
        for a in want:
            for b in want:
                if (want[a] ^ want[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert len(rows) == docs.count()
    for r in rows:
        assert r.component_id == group.get(r.doc_id)
        if r.doc_id:
            assert r.fingerprint % (1 << 64) == want[r.doc_id]


def test_one_document_of_each_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(1) == 1 and 2 not in ids and ids.count(9) == 1 and ids.count(None) == 1 and ids.count(5) == 1 and 6 not in ids


def test_bk_trees_find_every_close_pair():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 20, np.uint64)
    values = np.unique(np.concatenate([centres ^ (np.uint64(1) << np.uint64(b)) for b in (0, 1, 5, 40, 63)]))
    shards = np.sort(rng.integers(0, 3, len(values)))
    found = {(int(i), int(j)) for a, b in simhash.BKForest(shards, values).pairs(2) for i, j in zip(a, b)}
    want = {
        (i, j) for i in range(len(values)) for j in range(i)
        if shards[i] == shards[j] and int(values[i] ^ values[j]).bit_count() <= 2
    }
    assert found == want


def test_packed_pieces_hold_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, sequence=256, group_bytes=20_000).collect()
    plain = Tokenizer.from_file(path)
    want = collections.Counter(
        (r.doc_id, tuple(plain.encode(r.text or "", add_special_tokens=False).ids) + (0,)) for r in docs.collect()
    )
    whole = collections.Counter()
    for r in rows:
        if r.doc_id not in (9, None):
            whole[r.doc_id, r.start] = np.frombuffer(r.ids, "<u4").tolist()
    for (doc, ids), n in want.items():
        if n == 1 and doc is not None:
            assert [i for _, part in sorted((k[1], v) for k, v in whole.items() if k[0] == doc) for i in part] == list(ids)
    placed = collections.defaultdict(list)
    for r in rows:
        placed[r.sequence_id].append((r.offset, r.length))
    for parts in placed.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 256


def test_local_search_frees_bins_and_keeps_items():
    sizes = np.random.default_rng(5).integers(1, 60, 400).tolist()
    poor = [[i] for i in range(len(sizes))]
    better = packing.improve(poor, sizes, 100)
    assert sorted(i for b in better for i in b) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in b) <= 100 for b in better) and len(better) <= -(-sum(sizes) // 100) * 1.1
    assert packing.best_fit([], 10) == [] == packing.improve([], [], 10)


def test_word_tokens_equal_the_tokenizer_on_odd_text():
    texts = ["", None, "İstanbul ΣΑΣ it's 'tis", "a\x1cb", "x<|endoftext|>y", "日本語 123 ½", "a b c", "😀 ok"]
    tokens = word_tokens(tokenizer("word_bpe_49k.json"))
    ids, starts = tokens.encode(pa.array(texts))
    for text, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == tokens.whole.encode(text or "", add_special_tokens=False).ids


def test_sampled_pieces_decode_to_the_text_and_repeat(docs):
    model = tokenizer("piece_bpe_32k.model")
    one, other = (
        sampling.with_decoded_pieces(sampling.with_sampled_pieces(docs.repartition(n), model), model).collect() for n in (1, 5)
    )
    assert all(r.decoded == (r.text or "") for r in one)
    assert {(r.doc_id, tuple(r.pieces)) for r in one} == {(r.doc_id, tuple(r.pieces)) for r in other}


def test_segmentations_come_with_their_probability():
    lattice = sampling.piece_lattice(tokenizer("piece_bpe_32k.model"), 0.3)
    ids, starts = lattice.sample(pa.array(["hers"] * 40_000), np.arange(40_000))
    seen = collections.Counter(tuple(ids[a:b].tolist()) for a, b in zip(starts, starts[1:]))
    weight = {lattice.piece[n]: lattice.weight[n] for n in range(len(lattice.piece)) if lattice.piece[n] >= 0}
    odds = {k: np.exp(sum(weight[i] for i in k)) for k in seen}
    assert len(seen) > 3
    for k, n in seen.items():
        assert n / 40_000 == pytest.approx(odds[k] / sum(odds.values()), abs=0.01)


def test_fingerprints_estimate_shared_shingles(spark, docs):
    pairs = [(prose(1, 400), prose(1, 200)), (prose(1, 400), prose(2, 400)), ("", None), ("one two", "one two"), ("one", "")]
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    table = spark.createDataFrame(pairs, "a string, b string").select("a", "b", a.alias("x"), b.alias("y"))
    rows = table.select(
        "a", "b", fingerprints.resemblance(F.col("x"), F.col("y")).alias("near"),
        fingerprints.containment(F.col("y"), F.col("x")).alias("inside"), fingerprints.shingle_count(F.col("x")).alias("n"),
    ).collect()

    def runs(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    for r in rows:
        x, y = runs(r.a), runs(r.b)
        assert r.near == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=0.15)
        assert r.inside == pytest.approx(len(x & y) / len(y) if y else 1, abs=0.25)
        assert r.n == pytest.approx(len(x), rel=0.3)


def test_recurring_lines_go_and_copies_stay(spark):
    notice = "Printed for visitor {} of the made-up museum of paper boats, all rights kept by its keepers"
    rows = [(i, f"{prose(i, 40)}\n{notice.format(i)}\n\n{prose(100 + i, 30)}") for i in range(6)]
    copy = "\n".join(prose(200 + i, 25) for i in range(5))
    rows += [(i, copy) for i in range(10, 16)] + [(20, None), (21, ""), (None, notice.format(3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in templates.drop_recurring_lines(docs).collect()}
    for i in range(6):
        assert got[i].lines_dropped == 1 and got[i].text == f"{prose(i, 40)}\n\n{prose(100 + i, 30)}"
    assert all(got[i].text == copy for i in range(10, 16))
    assert got[20].text is None and got[21].text == "" and got[None].lines_dropped == 0
    assert templates.drop_recurring_lines(docs.limit(0)).count() == 0


def cleaned(spark, texts: dict[int, str]) -> dict[int, str]:
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return {r.doc_id: r.text for r in templates.drop_recurring_lines(docs).collect()}


def test_line_goes_from_unrelated_documents_and_a_group_of_copies(spark):
    line = "Read more made-up stories here."
    own = {i: f"{prose(300 + i, 40)}\n{prose(320 + i, 30)}" for i in range(4)}
    own |= {i: f"{prose(340, 40)}\n{prose(341, 30)}" for i in range(10, 30)}
    assert cleaned(spark, {i: f"{line}\n{t}" for i, t in own.items()}) == own


def test_notice_of_several_long_lines_goes(spark):
    notice = "\n".join(prose(400 + i, 12) for i in range(3))
    own = {i: f"{prose(410 + i, 50)}\n{prose(420 + i, 40)}" for i in range(6)}
    assert cleaned(spark, {i: f"{t}\n{notice}" for i, t in own.items()}) == own


def test_long_passage_of_two_unrelated_documents_goes(spark):
    passage = "\n".join(prose(440 + i, n) for i, n in enumerate((20, 25, 9)))
    short, line = prose(450, 30), prose(451, 51)
    own = {i: f"{prose(460 + i, 90)}\n{prose(470 + i, 40)}" for i in range(6)}
    texts = {i: f"{(passage, short, line)[i // 2]}\n{t}" for i, t in own.items()}
    assert cleaned(spark, texts) == {i: texts[i] if i in (2, 3) else t for i, t in own.items()}


def test_copies_with_an_edit_in_most_lines_keep_their_text(spark):
    lines = [prose(480 + i, 60) for i in range(5)]
    edited = [lines[0], *(" ".join(["extra", *line.split()]) for line in lines[1:])]
    texts = {1: "\n".join(lines), 2: "\n".join(edited), 3: prose(490, 40)}
    assert cleaned(spark, texts) == texts


def test_shortest_runs_cover_every_run():
    sizes = [int(n) for n in np.random.default_rng(5).integers(1, 30, 60)]
    lines = [(i + (i > 25), n) for i, n in enumerate(sizes)]
    found = set(templates.shortest_runs(lines, 50))
    for a in range(60):
        for b in range(a, 60):
            if sum(sizes[a : b + 1]) > 50 and (a > 25 or b <= 25):
                assert {i for f, l in found if a <= f and l <= b for i in range(f, l + 1)} == set(range(a, b + 1))
    assert all(sum(sizes[f : l + 1]) > 50 and (f > 25 or l <= 25) for f, l in found)


def test_list_in_a_single_document_stays(spark):
    entries = "\n".join(f"The reading room on floor {w} opens at nine every day" for w in WORDS[:8])
    texts = {1: entries, 2: prose(430, 40), 3: prose(431, 40)}
    assert cleaned(spark, texts) == texts


def test_quality_network_learns_and_reads_whole_texts():
    good = [prose(i, 60).encode() for i in range(150)]
    bad = [b" ".join([w.encode()] * 60) for w in WORDS * 10]
    net = quality.train(good + bad, np.r_[np.ones(150), np.zeros(150)].astype(np.float32), steps=150)
    assert (quality.score_texts(net, good) > 0.5).mean() > 0.95 and (quality.score_texts(net, bad) < 0.5).mean() > 0.95
    clean = " ".join(WORDS * 30_000).encode()
    late = clean + b" river" * 60
    assert quality.score_texts(net, [late])[0] < quality.score_texts(net, [clean])[0]
    one_by_one = [quality.score_texts(net, [t])[0] for t in good[:5]]
    assert np.allclose(quality.score_texts(net, good[:5]), one_by_one, atol=1e-5)
    assert 0 <= quality.score_texts(net, [b""])[0] <= 1
    assert quality.score_texts(quality.train([], np.empty(0, np.float32)), [b"x"])[0] == 0.5


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, tokenizer("word_bpe_49k.json")).count() == 0
    assert sampling.with_sampled_pieces(none, tokenizer("piece_bpe_32k.model")).count() == 0


def test_code_stays_whole_and_loses_only_a_shared_licence(spark):
    # Made-up programs with the lines that every program has.
    def program(name: str) -> str:
        return (
            f"import os\n\ndef {name}(path):\n    try:\n        with open(path) as file:\n            return file.read()\n"
            f"    except ValueError:\n        return None\n\n\nif __name__ == \"__main__\":\n    print({name}(os.sep))"
        )

    programs = {i: program(f"load_{w}_{WORDS[-i]}") + "".join(f"\n    # {prose(500 + 20 * i + n, 30)}" for n in range(9))
                for i, w in enumerate(WORDS[:6])}
    assert cleaned(spark, programs) == programs
    licence = "\n".join(f"# {prose(700 + i, 20)}" for i in range(4))
    assert cleaned(spark, {i: f"{licence}\n{t}" for i, t in programs.items()}) == programs


def test_short_lines_stay_where_few_documents_hold_them(spark):
    texts = {i: f"Introduction\n{prose(540 + i, 60)}\nSee also\n{prose(560 + i, 40)}" for i in range(7)}
    assert cleaned(spark, texts) == texts


def test_copies_are_found_whatever_else_shares_their_lines(spark):
    # Pairs of copies with edits; every line of a pair is in some other document too.
    rng, rows = np.random.default_rng(7), []
    pool = [prose(600 + i, 12) for i in range(300)]
    for pair in range(60):
        lines = [pool[i] for i in rng.choice(300, 10, replace=False)]
        own = prose(1000 + pair, 150)
        rows += [(f"{pair}", "\n".join([*lines, own])), (f"{pair}", "\n".join([*lines, own.replace("river", "rivers", 3)]))]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, pair string, text string")
    lines = templates.line_table(docs, 4).where("sketch is not null").select("doc", "sketch")
    family = {r.doc: r.family for r in templates.copy_groups(lines).collect()}
    doc = {r.doc_id: r.doc for r in docs.select("doc_id", templates.document_key().alias("doc")).collect()}
    found = sum(family.get(doc[i], doc[i]) == family.get(doc[i + 1], doc[i + 1]) for i in range(0, 120, 2))
    assert found >= 0.95 * 60


def test_busy_leaf_is_split_by_further_words(spark):
    """The lines of a busy leaf find their templates by the words they share, and get the same ones as in a small leaf."""
    rows = [(1, i, f"a b c d {WORDS[i % 15]} {i} x y z w") for i in range(12_000)] + [(2, -i, f"a b {i}") for i in range(1, 9)]
    lines = spark.createDataFrame(rows, "leaf long, line long, words string")
    merged = {r.line: r.template for r in templates.merged_templates(lines, 0.8).collect()}
    assert merged == {i: 0 for i in range(1, 12_000)}


def test_leaf_compares_as_if_with_every_template():
    rng = np.random.default_rng(5)
    for words in (1, 3, 4, 5, 6, 9, 14, 25):
        leaf, plain = templates.Leaf(words, 4, 0.8), []
        for line in range(400):
            text = ["a", "b", "c", "d", *rng.choice(["x", "y", "z", templates.WILDCARD], 25, p=[0.6, 0.2, 0.1, 0.1])][:words]
            agreed = [sum(x == y for x, y in zip(known, text)) / words for known, _ in plain]
            if agreed and max(agreed) >= 0.8:
                known, name = plain[agreed.index(max(agreed))]
                known[:] = [x if x == y else templates.WILDCARD for x, y in zip(known, text)]
            else:
                name = line
                plain.append((text, line))
            assert leaf.template(line, text) == name


def test_columns_named_like_inner_ones_stay(spark):
    line = "Read more made-up stories of the paper museum here."
    texts = [(i, f"{line}\n{prose(580 + i, 50)}", i, "x", [1]) for i in range(4)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, doc int, row string, spans array<int>")
    got = templates.drop_recurring_lines(docs)
    assert got.columns == [*docs.columns, "lines_dropped"]
    assert {(r.doc, r.row, r.lines_dropped) for r in got.collect()} == {(i, "x", 1) for i in range(4)}


def test_pieces_without_ids_spread_over_the_groups(spark):
    docs = spark.createDataFrame([(None, prose(i, 100)) for i in range(400)], "doc_id long, text string")
    packed = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), sequence=512, group_bytes=20_000)
    groups = packed.selectExpr("sequence_id % 13 as g").groupBy("g").count().collect()
    assert len(groups) > 8 and max(r["count"] for r in groups) < 100
