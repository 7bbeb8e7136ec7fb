"""Manifests, spelling variants and token files on small made-up tables, against plain versions."""

import hashlib
import json
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.llm import manifest, spelling, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, path string, ids string"
RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choices("abcdeé", k=RNG.randint(5, 9))) for _ in range(300)]
TEXTS = [None, "", " \n ", "One", "a  b   c\n\n d \t e", "it's  12,5 x  y\x1c z <|endoftext|> end ", "東京 naïve\r\nÜBER", "x" * 70_000,
         " ".join(RNG.choices(VOCABULARY, k=40_000))] + [" ".join(RNG.choices(VOCABULARY, k=30)) for _ in range(600)]
ROWS = [(i, t, (None, "", "de", "en")[min(3, i % 7)], "s", i or None, "r", "p", "i") for i, t in enumerate(TEXTS)]
ROWS += [ROWS[3], (None, "no id", "en", None, None, None, None, None), (None,) * 8]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(path, mode="overwrite")
    return spark.read.parquet(path)


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves, fanout):
    """Root and, per leaf, the siblings before and after on each level, taken level by level."""
    nodes, paths, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run, own = nodes[i - i % fanout:][:fanout], i % fanout
            path.append(("".join(run[:own]), "".join(run[own + 1:])))
        nodes = [_sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_equal_a_plain_tree(spark, docs, fanout):
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    leaves = docs.select("doc_id", "lang", "root", manifest.row_digest(columns).alias("leaf"))
    found = manifest.proofs(leaves, fanout=fanout)
    assert found.columns == ["doc_id", "lang", "leaf", "subroot", "root", "path"]
    groups = {}
    for doc_id, text, lang, source, n_chars, *_ in ROWS:
        leaf = _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf))
    order = sorted(groups, key=lambda lang: (lang is not None, lang or ""))
    trees = {lang: _tree([leaf for *_, leaf in sorted(groups[lang])], fanout) for lang in order}
    root, above = _tree([trees[lang][0] for lang in order], fanout)
    expected = Counter((lang, leaf, trees[lang][0], root, tuple(path + top)) for lang, top in zip(order, above)
                       for (*_, leaf), path in zip(sorted(groups[lang]), trees[lang][1]))
    assert Counter((r.lang, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in found.collect()) == expected
    checked = found.select((manifest.folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("true"),
                           (manifest.folded(F.sha2("leaf", 256), F.col("path")) == F.col("root")).alias("false"))
    assert [tuple(r) for r in checked.distinct().collect()] == [(True, False)]
    assert manifest.proofs(leaves.limit(0)).count() == 0


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_equal_all_pairs(spark, docs):
    # Made-up words: a frequent one, slips of it, and a slip of a slip.
    made = ["regular"] * 400 + ["regulr"] * 30 + ["reguler"] * 30 + ["reguller"] * 3 + ["régular"] * 2 + ["Regular", "regularly"]
    words = spelling.words(docs, 5).select("word").union(spark.createDataFrame([(w,) for w in made] + [(None,)], "word string"))
    n = {w: k for w, k in Counter(r.word for r in words.collect() if r.word).items() if len(w) >= 5 and k >= 2}
    near = {w: [o for o in n if abs(len(o) - len(w)) < 2 and _one_edit(w, o)] for w in n}
    best = {w: min(others, key=lambda o: (-n[o], o)) for w, others in near.items() if others}
    form = {w: o for w, o in best.items() if n[o] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert root("reguller") == "regular" and form["reguller"] == "reguler"
    found = spelling.variants(words, least_length=5).collect()
    assert {tuple(r) for r in found} == {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert len(found) == len(n)
    assert spelling.variants(words.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    text = "ABC-defÀÉ x 東京 ABCDEFG1hij"
    rows = spelling.words(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), 3).collect()
    assert [r.word for r in rows] == ["abc", "defÀÉ", "abcdefg", "hij"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, definition, work_dir):
    token_files.write_texts(docs, definition, f"{work_dir}/tokens", end=0)
    found = sorted(token_files.read(spark, f"{work_dir}/tokens").collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    ids = {text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for _, text, *_ in ROWS}
    assert [r.doc_id for r in found] == sorted((d for d, *_ in ROWS), key=lambda d: (d is not None, d or 0))
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == \
        Counter((d, np.array(ids[t], "<u4").tobytes()) for d, t, *_ in ROWS)
    assert [r.start for r in found] == np.cumsum([0] + [len(r.ids) // 4 for r in found])[:-1].tolist()
    token_files.write_texts(docs.limit(0), definition, f"{work_dir}/none")
    assert token_files.read(spark, f"{work_dir}/none").count() == 0


def test_accented_words_are_pieces_of_their_own():
    pieces, edges = token_files._pieces(pa.array(["déjà, été.", "", "où\nÉté 2×ÿ"]))
    assert pieces.to_pylist() == ["déjà", ",", " été", ".", "où", "\nÉté", " 2×ÿ"]
    assert edges.tolist() == [0, 4, 4, 7]


@pytest.mark.parametrize("whole_words_first", [False, True])
def test_pieces_get_the_ids_of_whole_texts(definition, whole_words_first):
    parts = json.loads(definition)
    parts["model"]["ignore_merges"] = whole_words_first
    parts["model"]["vocab"]["\u0120qzxqz"] = 50_300  # a made-up word that no merge gives
    changed = json.dumps(parts)
    tokenizer = Tokenizer.from_str(changed)
    tokenizer.encode_special_tokens = True
    marks = ["a", "the", " qzxqz", " ", "  ", "\n", "\t", "é", "É", "×", "÷", "ª", "ß", "ÿ", "Ā", "中", "'s", "'", "1", "²", "\u0301",
             "\u00a0", "\u2003", "\u3000", "\x85", "\x1c", "\0", ".", "\r\n", "<|endoftext|>", "😀", "да"]
    texts = ["".join(RNG.choices(marks, k=RNG.randint(0, 30))) for _ in range(3000)]
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert any(50_300 in ids for ids in expected) == whole_words_first
    assert [ids.tolist() for ids in token_files._encoded(pa.array(texts), changed)] == expected


@pytest.mark.parametrize("size", [0, 1, 64, token_files.STRETCH, token_files.STRETCH + 1, 3 * token_files.STRETCH - 65])
def test_blocks_decode_and_notice_damage(size):
    ids = np.array([min(50_000, int(RNG.paretovariate(0.6))) for _ in range(size)], np.int32)
    coder = token_files.Coder(token_files.scaled(dict(Counter(ids.tolist()))))
    block = token_files.encode_block(ids, coder)
    assert (token_files.decode_block(block, size, coder) == ids).all()
    if size > 64:
        block["checkpoints"][-1]["checksum"] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            token_files.decode_block(block, size, coder)


def test_checksums_are_those_of_the_ids(spark, definition, docs, work_dir):
    token_files.write_texts(docs.where("doc_id = 3"), definition, work_dir + "/one")
    row = token_files.read(spark, work_dir + "/one").select(F.crc32("ids").alias("sum"), "ids").first()
    assert row["sum"] == zlib.crc32(bytes(row.ids))
