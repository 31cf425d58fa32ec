"""Recurring lines found with a log-template tree and dropped from documents.

Fields that vary (any word with a digit) count as a wildcard. A line goes down a
tree of fixed depth: by its number of words, then by its leading words. In the
leaf it joins the first template that agrees with it on enough words, and the
words on which they differ become wildcards too. Templates found in several unrelated documents are
boilerplate, and so are long passages found in two of them; the shorter a line
and the larger the corpus, the more documents it takes. Documents that share
most of their text are copies and count once. Program code loses comments only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelview.llm.components import connected_components
from panelview.llm.fingerprints import resemblance
from panelview.llm.storage import stored

DIGIT = re.compile(r"\d")
WILDCARD = "<*>"
SKETCH = 64
# So many of a sketch's hashes, alone and in pairs, find its copies. One alone finds distant copies; two
# together are rarely shared by others, even where most runs of words are common phrases.
COPY_KEYS = 6
COPY_PAIRS = 4
# Lines up to this many words are short; phrases of w words recur by chance in up to one of COMMON ** w documents.
SHORT_WORDS = 5
COMMON = 3
# How lines of program code end or begin, and how comments do.
CODE_ENDS = frozenset(";{}()[]:,=\\")
CODE_STARTS = (" ", "\t", "import ", "from ", "package ", "using ", "#include ")
CODE_WORDS = 20
COMMENTS = ("# ", "// ", "* ", "-- ", "; ", "% ")


def hashed(text: str) -> int:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(text.encode()) - (1 << 63)


def droppable(lines: list[str]) -> list[bool]:
    """Which of a text's ``lines`` it can do without: any of prose, but of program code only the comments."""
    comments = [line.lstrip().startswith(COMMENTS) and "*/" not in line for line in lines]
    code = others = 0
    for line, comment in zip(lines, comments):
        others += not comment
        code += not comment and (line.startswith(CODE_STARTS) or line.rstrip()[-1] in CODE_ENDS) and len(line.split()) <= CODE_WORDS
    return comments if others and 2 * code >= others else [True] * len(lines)


def parsed_lines(text: str | None) -> list[tuple[list[str], bool]]:
    """The words of each line that has any, with variable ones masked, and whether the text can do without the line."""
    lines = [line for line in (text or "").split("\n") if line and not line.isspace()]
    words = ([WILDCARD if DIGIT.search(w) else w for w in line.split()] if DIGIT.search(line) else line.split() for line in lines)
    return list(zip(words, droppable(lines)))


def leaf_of(words: list[str], depth: int) -> int:
    """Where the words of a line lead in the tree: their number, then the first ``depth`` of them."""
    return hashed(f"{len(words)} {' '.join(words[:depth])}")


def sketch(lines: list[str]) -> np.ndarray:
    """The smallest hashes of all runs of three words in ``lines``, ascending."""
    words = np.fromiter(map(crc32, " ".join(lines).encode().split(b" ")), np.uint64)
    words = np.concatenate([words, np.zeros(max(0, 3 - len(words)), np.uint64)])
    odd = np.uint64(0x9E3779B97F4A7C15)
    runs = ((words[:-2] * odd + words[1:-1]) * odd + words[2:]) * odd
    runs = (runs ^ (runs >> np.uint64(32))) * odd
    runs = (runs ^ (runs >> np.uint64(29))).view(np.int64)
    if len(runs) > 4 * SKETCH:  # Hashes are spread evenly, so the smallest are nearly always below this bound.
        low = np.unique(runs[runs < (4 * SKETCH << 64) // len(runs) - (1 << 63)])
        if len(low) >= SKETCH:
            return low[:SKETCH]
    return np.unique(runs)[:SKETCH]


def document_key() -> Column:
    """Tells rows apart that repeat a doc_id with another text."""
    return F.xxhash64("doc_id", "text")


def line_table(docs: DataFrame, depth: int) -> DataFrame:
    """(doc, place, line, leaf, words, sketch): every droppable line, numbered among those with words, and how many.

    The first of them in a document carries the sketch of its whole text.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, lines, leaves, sizes, sketches = [], [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                parsed = [(" ".join(words), words, free) for words, free in parsed_lines(text.as_py())]
                held = [(place, *line) for place, line in enumerate(parsed) if line[2]]
                rows += [row] * len(held)
                places += [h[0] for h in held]
                lines += [hashed(h[1]) for h in held]
                leaves += [leaf_of(h[2], depth) for h in held]
                sizes += [len(h[2]) for h in held]
                sketches += [sketch([line[0] for line in parsed]), *[None] * (len(held) - 1)] if held else []
            columns = [pa.array(places, pa.int32()), pa.array(lines, pa.int64()), pa.array(leaves, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(pa.array(rows, pa.int64())), *columns, pa.array(sizes, pa.int32()), pa.array(sketches, pa.list_(pa.int64()))],
                names=["doc", "place", "line", "leaf", "words", "sketch"],
            )

    keyed = docs.where("doc_id is not null").select(document_key().alias("doc"), "text")
    return keyed.mapInArrow(parse, "doc long, place int, line long, leaf long, words int, sketch array<long>")


def line_words(docs: DataFrame, depth: int) -> DataFrame:
    """(leaf, line, words): the masked words of every droppable line."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {" ".join(w): leaf_of(w, depth) for text in batch["text"] for w, free in parsed_lines(text.as_py()) if free}
            columns = [list(seen.values()), [hashed(w) for w in seen], list(seen)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                names=["leaf", "line", "words"],
            )

    return docs.where("doc_id is not null").select("text").mapInArrow(parse, "leaf long, line long, words string")


class Leaf:
    """Templates of one leaf, as rows of word hashes; a wildcard is zero.

    A line that agrees with a template on enough words has all words of some block in common with it, if the words
    are cut into one block more than may differ. So a line is compared only with templates that share a block,
    however many the leaf has. The leading words are in no block, as the whole leaf shares them.
    """

    def __init__(self, words: int, depth: int, similarity: float):
        self.rows, self.names = np.empty((8, words), np.int64), []
        self.similarity = similarity
        differing = sum((words - n) / words >= similarity for n in range(1, words + 1))
        ends = [depth + (words - depth) * i // (differing + 1) for i in range(differing + 2)]
        # With more blocks than words some are empty, and every template shares those.
        self.blocks = list(zip(ends, ends[1:])) if words - depth > differing else [(0, 0)]
        self.sharing: dict[tuple[int, bytes], list[int]] = {}

    def keys(self, row: np.ndarray) -> list[tuple[int, bytes]]:
        return [(first, row[first:last].tobytes()) for first, last in self.blocks]

    def template(self, line: int, words: list[str]) -> int:
        """Name of the template that ``line`` joins or starts; a template is named for its first line."""
        row = np.array([0 if w == WILDCARD else hash(w) for w in words], np.int64)
        keys = self.keys(row)
        near = np.unique(np.array([i for key in keys for i in self.sharing.get(key, ())], np.int64))
        if len(near):
            agreed = (self.rows[near] == row).mean(axis=1)
            best = int(agreed.argmax())
            if agreed[best] >= self.similarity:
                known = self.rows[near[best]]
                before = self.keys(known)
                known[known != row] = 0
                for key in set(self.keys(known)).difference(before):
                    self.sharing.setdefault(key, []).append(int(near[best]))
                return self.names[near[best]]
        if len(self.names) == len(self.rows):
            self.rows = np.concatenate([self.rows, np.empty_like(self.rows)])
        self.rows[len(self.names)] = row
        for key in keys:
            self.sharing.setdefault(key, []).append(len(self.names))
        self.names.append(line)
        return line


def merged_templates(lines: DataFrame, similarity: float, depth: int = 4) -> DataFrame:
    """(line, template) for the lines of ``lines`` (leaf, line, words) that joined another line's template."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, leaf = None, None
        for batch in batches:
            moved = []
            for key, line, words in zip(*(batch[c].to_pylist() for c in ("leaf", "line", "words"))):
                words = words.split(" ")
                if key != at:
                    at, leaf = key, Leaf(len(words), depth, similarity)
                if (name := leaf.template(line, words)) != line:
                    moved.append((line, name))
            yield pa.RecordBatch.from_arrays(
                [pa.array([m[i] for m in moved], pa.int64()) for i in (0, 1)], names=["line", "template"]
            )

    ordered = lines.distinct().repartition("leaf").sortWithinPartitions("leaf", "line")
    return ordered.mapInArrow(join, "line long, template long")


def copy_groups(sketches: DataFrame) -> DataFrame:
    """(doc, family) for the documents of ``sketches`` (doc, sketch) that have copies.

    Two documents are copies when over a third of all their runs of three words
    are in both, as when texts of equal length have half in common. Copies share some
    of the smallest hashes in their sketches. Each document is compared with the first and
    the last one that has such a hash too, so the work does not grow with the pairs of copies.
    """
    sketches = stored(sketches.dropDuplicates(["doc"]), "sketches")
    pairs = F.array(*[F.xxhash64(F.get("sketch", F.lit(i)), F.get("sketch", F.lit(i + 1))) for i in range(COPY_PAIRS)])
    keys = sketches.select("doc", F.explode(F.concat(F.slice("sketch", 1, COPY_KEYS), pairs)).alias("key"))
    ends = keys.groupBy("key").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a != b")
    other = F.explode(F.array("a", "b")).alias("other")
    pairs = stored(keys.join(ends, "key").select("doc", other).where("doc != other").distinct(), "document-pairs")
    links = (
        pairs.join(sketches, "doc")
        .join(sketches.toDF("other", "other_sketch"), "other")
        .where(resemblance(F.col("sketch"), F.col("other_sketch"), SKETCH) > 1 / 3)
        .select(F.col("doc").alias("a"), F.col("other").alias("b"))
    )
    return connected_components(stored(links, "copies")).toDF("doc", "family")


def shortest_runs(lines: list[tuple[int, int]], words: int) -> Iterator[tuple[int, int]]:
    """(first, last) index of the shortest runs of adjoining ``lines`` (place, words) with more than ``words`` words.

    There is one from each line on and one up to each line, where the lines
    suffice. Together they cover every longer run, wherever it starts and ends.
    """
    start = first = total = 0
    for last, (place, size) in enumerate(lines):
        if last and place != lines[last - 1][0] + 1:
            start, first, total = last, last, 0
        total += size
        before = first
        while total > words:
            yield first, last
            total -= lines[first][1]
            first += 1
        if before == first > start:
            yield first - 1, last


def passages(lines: DataFrame, words: int) -> DataFrame:
    """(doc, family, passage, first, last): the shortest runs of over ``words`` words in ``lines``, by place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, family, held in zip(*(batch[c] for c in ("doc", "family", "held"))):
                held = sorted((h["place"], h["words"], h["template"]) for h in held.as_py())
                for first, last in shortest_runs([h[:2] for h in held], words):
                    passage = hashed(" ".join(str(h[2]) for h in held[first : last + 1]))
                    rows.append((doc.as_py(), family.as_py(), passage, held[first][0], held[last][0]))
            kinds = [pa.int64()] * 3 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                names=["doc", "family", "passage", "first", "last"],
            )

    held = lines.groupBy("doc", "family").agg(F.collect_set(F.struct("place", "words", "template")).alias("held"))
    return held.mapInArrow(cut, "doc long, family long, passage long, first int, last int")


def recurring_lines(
    docs: DataFrame, min_documents: int = 3, depth: int = 4, similarity: float = 0.8, passage_words: int = 50
) -> DataFrame:
    """(doc, spans): for each document with boilerplate, the first and last places of runs of such lines.

    A template is boilerplate where at least ``min_documents`` unrelated documents
    hold it; short lines need more, and so do all but long ones in a large corpus. A line
    or a run of adjoining lines with more than ``passage_words`` words is boilerplate
    from two unrelated documents on. A group of copies counts as one document, so text
    that only copies share is not boilerplate.
    """
    lines = stored(line_table(docs, depth), "lines")
    leaves = lines.groupBy("leaf").agg(F.min("line").alias("a"), F.max("line").alias("b"))
    mixed = stored(leaves.where("a != b").select("leaf"), "mixed-leaves")
    worded = line_words(docs, depth).join(mixed, "leaf", "left_semi")
    merged = stored(merged_templates(worded, similarity, depth), "templates")
    template = F.coalesce("template", "line").alias("template")
    named = stored(lines.join(merged, "line", "left").select("doc", "place", template, "words"), "named-lines")
    copies = copy_groups(lines.where("sketch is not null").select("doc", "sketch"))
    held = named.join(copies, "doc", "left").withColumn("family", F.coalesce("family", "doc"))
    held = stored(held, "lines-of-families")
    # Stored, so that the joins below start from plain tables and Spark can split the rows of a very common template.
    families = held.select("template", "family").distinct().groupBy("template").agg(F.count("*").alias("families"))
    spread = stored(families.where(F.col("families") >= min(2, min_documents)), "template-counts")
    often = stored(held.join(spread, "template"), "frequent-lines")
    runs = stored(passages(often, passage_words), "passages")
    ends = runs.groupBy("passage").agg(F.min("family").alias("a"), F.max("family").alias("b"))
    repeated = stored(ends.where("a != b").select("passage"), "repeated-passages")
    needed = F.greatest(min_documents * SHORT_WORDS / F.col("words"), docs.count() / F.pow(F.lit(COMMON), "words"), F.lit(min_documents))
    single = often.where(F.col("families") >= needed).selectExpr("doc", "place as first", "place as last")
    spans = single.union(runs.join(repeated, "passage").select("doc", "first", "last"))
    return spans.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def without_places(text: str, places: set[int]) -> tuple[str, int]:
    """``text`` without the lines at ``places``, counted over the lines that have words, and how many went."""
    lines, kept, place = text.split("\n"), [], 0
    for line in lines:
        worded = bool(line.strip())
        if not worded or place not in places:
            kept.append(line)
        place += worded
    return "\n".join(kept), len(lines) - len(kept)


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = 3, depth: int = 4, similarity: float = 0.8, passage_words: int = 50
) -> DataFrame:
    """``docs`` without boilerplate lines in ``text``, with their number in ``lines_dropped``.

    Null and empty texts stay as they are, and so do rows without a doc_id and all
    blank lines. Rows that repeat a doc_id with another text count as further
    documents. A column called lines_dropped is replaced.
    """
    drops = recurring_lines(docs, min_documents, depth, similarity, passage_words)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch["row"].flatten()))
            texts, counts = [], []
            for text, spans in zip(columns["text"], batch["spans"]):
                text, dropped = text.as_py(), 0
                if spans := spans.as_py():
                    places = {p for span in spans for p in range(span["first"], span["last"] + 1)}
                    text, dropped = without_places(text, places)
                texts.append(text)
                counts.append(dropped)
            columns |= {"text": pa.array(texts, pa.string()), "lines_dropped": pa.array(counts, pa.int32())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    rows = docs.drop("lines_dropped")
    names = rows.columns
    # The caller's columns travel in one struct, apart from those used here.
    keyed = rows.select(document_key().alias("doc"), F.struct(*names).alias("row"))
    return keyed.join(drops, "doc", "left").select("row", "spans").mapInArrow(clean, rows.withColumn("lines_dropped", F.lit(0)).schema)
