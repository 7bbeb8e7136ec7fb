"""Corpus operators on small made-up documents, against plain versions."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from salescope.llm import (
    bpe, chat, components, fingerprints, html_text, language, mixing, quality, simhash, substrings, toxicity)
from salescope.session import stage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"
RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefgh", k=RNG.randint(2, 7))) for _ in range(900)]


def _text(n):
    return " ".join(RNG.choices(WORDS, k=n))


PASSAGE = _text(60)
TEXTS = [None, "", " \n ", "One", "one", _text(12), "x" * 5000, "naïve café 東京 ÜBER it's  12,5\n\n\tend ", _text(3000),
         _text(90) + " " + PASSAGE + " " + _text(40), _text(70) + "\n" + PASSAGE + " " + _text(90),
         "a b c d e f a b c d e f", "same line\nsame line\n\nother", "### $$$ %%% ***"]
ROWS = [(i, t, "en", "s1" if i % 3 else None, None, f"r{i}") for i, t in enumerate(TEXTS)]
ROWS += [ROWS[5], (None, TEXTS[5], None, "s2", 1, "no id"), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(path, mode="overwrite")
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups(values, linked):
    """Smallest member that links reach from each value, by trying all pairs."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("shingle_words", [1, 3, 4])
def test_simhash_takes_the_majority_of_all_shingles(monkeypatch, shingle_words):
    monkeypatch.setattr(simhash, "BLOCK", 7)  # texts of less than one, of exactly one and of several blocks
    for text in [None, "", " \n", "One", "one TWO", "\u00c9t\u00e9 \ud800 x\u00a0y\tz", *(" ".join(WORDS[:n]) for n in (3, 7, 9, 10, 60))]:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        size = min(shingle_words, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[at:at + size]), 42) for at in range(len(words) - size + 1)] if words else []
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, shingle_words) % 2 ** 64 == expected


def test_links_between_fingerprints_are_complete(spark):
    values = set()
    for _ in range(12):
        value = RNG.getrandbits(64)
        for _ in range(12):  # a chain whose ends are far apart
            values.add(value)
            for bit in RNG.sample(range(64), RNG.randint(1, 4)):
                value ^= 1 << bit
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {r.node: r.root for r in simhash.link_fingerprints(frame).collect()}
    expected = _groups(signed, lambda a, b: bin((a ^ b) & (2 ** 64 - 1)).count("1") <= 3)
    assert {v: found.get(v, v) for v in signed} == expected


def test_fingerprint_index_is_never_broadcast(spark):
    prints = spark.range(1000).withColumnRenamed("id", "fingerprint")
    plan = simhash._index_members(prints, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_are_joined_without_broadcasts(docs, monkeypatch):
    plans = []

    def planned(df, *names):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, *names)

    monkeypatch.setattr(simhash, "stage", planned)
    monkeypatch.setattr(components, "stage", planned)
    plans.append(simhash.keep_one_of_each(docs)._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in plan for plan in plans) > 5
    assert not [plan for plan in plans if "Broadcast" in plan]


def test_near_duplicates_and_the_one_kept(docs, nothing):
    rows = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert len(rows) == len(ROWS)
    by_id = {i: (f, c) for i, f, c in rows if i is not None}
    assert by_id[0] == by_id[1] == by_id[2] == ("0" * 16, 0) and by_id[4][1] == 3
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in rows})
    assert simhash.near_duplicates(nothing).collect() == [] == simhash.keep_one_of_each(nothing).collect()


def test_repeated_passage_stays_once(docs, nothing):
    rows = {r.row: r for r in substrings.without_repeats(docs).collect()}
    assert rows["r9"].text == TEXTS[9]
    assert len(TEXTS[10]) - len(rows["r10"].text) > len(PASSAGE) * 0.5
    assert rows["r10"].text[:200] == TEXTS[10][:200] and rows["r8"].text == TEXTS[8]
    assert rows["r0"].text is None and rows["r6"].text == TEXTS[6]
    assert substrings.without_repeats(nothing).collect() == []


def test_repeated_passages_go_to_the_last_word(spark):
    passages = [_text(n) for n in (20, 21, 25, 51, 60) * 12]
    before = [f"{_text(25)} start{i}" for i in range(len(passages))]
    after = [f"end{i} {_text(25)}" for i in range(len(passages))]
    rows = [(i, f"{_text(30)} {p} {_text(30)}") for i, p in enumerate(passages)]
    rows += [(100 + i, f"{before[i]} {p}\n{after[i]}") for i, p in enumerate(passages)]
    rows += [(200, "la " * 100 + "once"), (201, _text(19)), (202, f"{passages[3]} {before[0]} {passages[3]}")]
    found = {r.doc_id: r.text for r in
             substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert all(found[i] == rows[i][1] for i in range(len(passages)))
    for i in range(len(passages)):
        assert found[100 + i].split() == f"{before[i]} {after[i]}".split()
    assert found[200] == "la " * 20 + "once" and found[201] == rows[-2][1]
    assert found[202] == ""


def test_periodic_stretches_are_recognised(spark):
    stretch = "tra la " * 40
    rows = [(1, f"{_text(30)} one {stretch}two {_text(30)}"), (2, f"{_text(30)} three {stretch}four {_text(30)}")]
    found = {r.doc_id: r.text for r in substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2] == rows[1][1].replace(stretch, "")


def test_passage_length_follows_the_script():
    hindi, korean, thai, chinese = "यह एक छोटा वाक्य है ", "이것은 짧은 문장 입니다 ", "นี่คือประโยค", "這是一個句子"
    assert [substrings.length_in_words(t) for t in (hindi, korean, thai, chinese)] == [5, 4, 3, 3]
    assert len(substrings.window_runs(hindi * 3)) == 0 < len(substrings.window_runs(hindi * 4))
    assert substrings.without_words(chinese * 6, [(0, 36)]) == chinese * 6
    assert substrings.without_words(chinese * 7, [(0, 42)]) == ""


def test_runs_resist_insertions():
    text = _text(2000)
    before, after = ({*map(tuple, substrings.window_runs(t)[:, :2].tolist())} for t in (text, "something new " + text))
    assert len(before - after) <= 2


def test_quality_measures_match_a_plain_count(docs, nothing):
    found = {r.doc_id: r for r in quality.ledger(docs).collect() if r.doc_id is not None}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        counts, covered = Counter(windows), set()
        for j, window in enumerate(windows):
            covered.update(range(j, j + 5) if counts[window] > 1 else ())
        lines = [line for line in (text or "").split("\n") if line.split()]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.n_symbols) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered),
            sum(c in "#*$%&|<>" for w in words for c in w))
    kept = quality.ledger(docs).where(quality.passes("base")).count()
    lost = {r.rule: r for r in quality.ablations(quality.ledger(docs), "base").collect()}
    assert kept == len(ROWS) - lost["few_words"].failed - lost["repeated_words"].only
    assert quality.ledger(nothing).collect() == []


def test_mix_meets_its_targets(spark, nothing):
    rows = [(i, " ".join("w" * (1 + i % 7)), None, s, None, "") for i in range(900)
            for s in ["a" if i % 3 else None if i % 2 else "b"]]
    docs = spark.createDataFrame(rows, SCHEMA)
    report = mixing.mix_report(docs)
    found = report.toPandas()
    again = mixing.mix_report(docs.repartition(5)).toPandas()
    assert dict(zip(found.doc_id, found.taken)) == dict(zip(again.doc_id, again.taken))
    assert (found.taken <= 3 * found["size"]).all()
    for _, own in found.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 14
    assert abs(found.drop_duplicates("target").target.sum() - found["size"].sum()) < 1e-6
    assert mixing.mixed(docs).count() == found.copies.sum()
    assert mixing.mix_report(nothing).collect() == []


def test_tokens_equal_those_of_whole_texts(docs, nothing):
    ranks = {bytes([i]): i for i in range(256)}
    for pair in (b"ab", b"he", b" a", b"\xc3\xa9", b"ef", b"abc", b"\n\n"):
        ranks[pair] = len(ranks)
    whole = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = [(r.doc_id, r.ids) for r in bpe.encode(docs, ranks).collect()]
    expected = [(r[0], whole.encode_ordinary(r[1] or "")) for r in ROWS]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
    back = {r.doc_id: r for r in bpe.round_trip(docs, ranks).collect() if r.doc_id is not None}
    assert all(back[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(TEXTS))
    assert bpe.encode(nothing, ranks).collect() == []
    assert bpe.round_trip(nothing, ranks).collect() == []


def test_language_of_known_and_unseen_words(spark, docs):
    train = [(i, t, lang, None, None, "") for i, (t, lang) in enumerate(
        [("the house and the garden", "en"), ("das Haus und der Garten", "de")] * 5)]
    model = language.fit(spark.createDataFrame(train, SCHEMA))
    asked = spark.createDataFrame([(1, "the gardens"), (2, "Gartenhaus"), (3, "12 !"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(asked, model).collect()}
    assert [found[i][0] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"] and found[1][1] > 0.5
    kept = language.keep_known(docs, model)
    assert kept.columns == docs.columns and kept.where("text is null or trim(text) = ''").count() == 0


def _toxicity_of(spark, insult, usual, asked):
    """Scores of ``asked`` after made-up texts in which only ``insult`` tells the classes apart."""
    before = RNG.getstate()
    RNG.seed(7)  # the same texts whichever tests ran before
    rows = [(i, f"{_text(8)} {insult if i % 2 else usual(i)} {_text(4)}", i % 2) for i in range(600)]
    RNG.setstate(before)
    rows = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    asked = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    return [r.toxicity for r in toxicity.score(asked, model).orderBy("doc_id").collect()]


def test_toxicity_sees_through_inserted_characters(spark):
    found = _toxicity_of(spark, "idiot", lambda i: WORDS[i % 90],
                         ["you idiot", "you id*iot", "you id iot", "you i d i o t", WORDS[3], None, ""])
    assert found[0] > 0.5 and found[3] > 0.5
    assert min(found[1:3]) > found[4] and found[4] < 0.5 and found[5] == found[6] < 0.5


def test_toxicity_of_two_ordinary_words_in_any_script(spark):
    # Each word alone is as common in clean texts; the second pair is Cyrillic.
    for one, two in (("dirty", "swine"), ("\u0441\u0442\u0430\u0440\u044b\u0439", "\u043e\u0441\u0435\u043b")):
        found = _toxicity_of(spark, f"{one} {two}", lambda i: f"{one} {_text(3)} {two}",
                             [f"you {one} {two}", f"you {one} man", f"a {two}", f"so {one}. {two} run"])
        assert found[0] > 0.5 > max(found[1:])


def test_kernel_sums_equal_a_plain_count(monkeypatch):
    weights = np.random.default_rng(3).normal(size=1 << toxicity.TABLE_BITS)
    text = toxicity.plain("Ab c*d efg. hij K\u00e4\u00df x-y")
    phrases = toxicity.Phrases([toxicity.plain(""), text])
    assert sorted(phrases[i] for i in range(len(phrases.start))) == sorted(
        [" ab ", " c*d ", " efg. ", " hij ", " k\u00e4\u00df ", " x-y ", " ab c*d ", " c*d efg. ", " hij k\u00e4\u00df ", " k\u00e4\u00df x-y "])
    for i, value in enumerate(phrases.weigh(weights)):
        letters = np.array([1 if c == " " else ord(c) if c.isalpha() else 0 for c in phrases[i]], np.uint32)
        own = [(weights[t], toxicity.DECAY ** (end - 2)) for end, triple, whole in toxicity.triples(letters)
               for t, there in zip(triple, whole) if there]
        norm = max(1.0, sum(decay ** 2 for _, decay in own)) ** 0.5
        assert value == pytest.approx(sum(w * decay for w, decay in own) / norm)
    long = toxicity.plain(_text(500))
    model = toxicity.ToxicityModel(weights, 0.0)
    whole = model.judge([long, None, "x"])
    monkeypatch.setattr(toxicity, "CHARS_AT_ONCE", 50)
    assert [p for _, p in model.judge([long, None, "x"])] == [p for _, p in whole]


def test_chat_examples_read_back(spark):
    # Made-up turns, full of control strings and backslashes.
    turns = [(1, 0, "system", "a\\b <|end|>\n"), (1, 1, "user", None), (1, 2, "assistant", "</s>[INST] x"),
             (1, 3, "assistant", "\\<|user|>"), (1, 4, "user", "<"), (2, 0, None, "|>"), (None, 0, "assistant", "")]
    examples = chat.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert examples.where("conv_id = 1").count() == 3
    assert examples.where(F.col("formatted").contains("[INST]")).count() == 0
    found = {r.conv_id: r for r in chat.digests(examples).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_fingerprints_add_up():
    a, b, c = (_text(9) + ".\n" for _ in range(3))
    of = lambda text: fingerprints.written(fingerprints.vector(text))
    assert of(a + b + c) == of(c + a + b) == fingerprints.with_added(of(a + c), b) != of(a + b)
    assert fingerprints.with_removed(of(a + b), b) == of(a)
    assert fingerprints.likeness(of(a + b + c), of(a + b)) > 0.4 > 0.3 > fingerprints.likeness(of(a), of(b))
    assert fingerprints.likeness(of(None), of("")) == 1.0


def test_fingerprints_tell_many_repeats_apart():
    of = lambda text: fingerprints.written(fingerprints.vector(text))
    assert len({of("one\n" * 32_768), of("two\n" * 32_768), of("one\n" * 65_536), of("")}) == 4


def test_texts_without_full_stops_are_like_their_edited_copies():
    text, other = (" ".join(hashlib.sha256(f"{kind}{n}".encode()).hexdigest()[:7] for n in range(600)) for kind in "ab")
    of = lambda text: fingerprints.written(fingerprints.vector(text))
    half = len(text) // 2
    assert 0.3 < fingerprints.likeness(of(text), of(text[:half] + other[:half])) < 0.7
    assert fingerprints.likeness(of(text), of(other)) < 0.3


def test_sentences_are_cut_alike_anywhere():
    long = " ".join(f"w{n * n}" for n in range(300))
    assert len(fingerprints.parts_of(long)) > 5
    for before, after in [("", ""), ("x.\n", ". y"), ("\u3002", "\u3002")]:
        cut = fingerprints.parts_of(before + long + after)
        assert sum(part in cut for part in fingerprints.parts_of(long)) >= len(fingerprints.parts_of(long)) - 1
    assert fingerprints.parts_of("") == fingerprints.parts_of(" \n") == []


@pytest.mark.parametrize("letters", ["ab \n.!", "abcdefgh ", "ab. \u3002\uffff\U0001f600\ud800\x00"])
def test_sentences_are_cut_after_stops_and_chosen_letters(letters):
    def ends_part(text: str, at: int) -> bool:
        """Whether a part of ``text`` ends before place ``at``."""
        before = text[max(0, at - fingerprints.CONTEXT):at]
        if before[-1] in fingerprints.STOPS:
            return text[at] not in fingerprints.STOPS
        value = 0
        for letter in before:
            value = (value * 0x01000193 + ord(letter)) % 2 ** 32
        return len(before) == fingerprints.CONTEXT and not set(before) & set(fingerprints.STOPS) \
            and value * 0x9E3779B1 % 2 ** 32 < 2 ** (32 - fingerprints.PIECE_BITS)

    drawn = random.Random(5)
    for size in [*range(30), 500, 3000]:
        text = "".join(drawn.choices(letters, k=size))
        cuts = [0, *(at for at in range(1, size) if ends_part(text, at)), size]
        parts = [text[a:b].strip() for a, b in zip(cuts, cuts[1:])]
        assert fingerprints.parts_of(text) == [part for part in parts if part]


def test_main_text_of_a_page():
    # A made-up page.
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>A long <b>first</b> paragraph
    with\n many words in it, to be sure.<p>Short.</p><p>Another long paragraph that has many words in it.</p>
    <div class="comments"><p>First!</p></div></article><footer>&copy; me</footer>"""
    assert html_text.main_text(page) == ("Title & more A long first paragraph with many words in it, to be sure. Short. "
                                         "Another long paragraph that has many words in it.")
    assert [html_text.main_text(x) for x in (None, "", "<p>", "just text")] == ["", "", "", "just text"]


def _paragraph(name, n):
    return f"{name} " + "long words of a made-up page " * n


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><p>{lead}</p><div><p>{a}</p><p>{b}</p></div></article>",
    "<main><h1>Title</h1><section><p>{lead}</p></section><section><p>{a}</p><p>{b}</p></section></main>",
    "<main><article><h1>Title</h1><p>{lead}</p></article><article><p>{a}</p><p>{b}</p></article></main>",
    "<div><div><h1>Title</h1><p>{lead}</p></div><div><p>{a}</p><p>{b}</p></div></div>"])
def test_main_text_of_nested_and_split_articles(page):
    parts = {"lead": _paragraph("lead", 5), "a": _paragraph("a", 20), "b": _paragraph("b", 20)}
    links = "<div>" + "<a href=/x>Link</a><br>" * 12 + "</div>"
    found = html_text.main_text(f"<body>{links}{page.format(**parts)}{links}</body>")
    assert found == " ".join(["Title", *map(str.strip, parts.values())])


@pytest.mark.parametrize("page", [
    '<p class="notice">Skipped<p>{a}<p>{b}', '<ul><li class="promo">Skipped<li>{a}<li>{b}</ul>',
    '<ul><li class="promo">Skipped</ul><p>{a}<p>{b}', '<dl><dt class="promo">Skipped<dd>{a}<dd>{b}</dl>',
    '<table><tr class="menu"><td>Skipped<tr><td>{a}<td>{b}</table>', '<table><tr><td class="menu">Skipped<td>{a}<td>{b}</table>'])
def test_skipped_elements_end_without_end_tags(page):
    a, b = _paragraph("a", 20), _paragraph("b", 20)
    assert html_text.main_text(f"<body><article>{page.format(a=a, b=b)}</article>") == f"{a}{b}".strip()


PARAGRAPH = "<p>" + "The council met on Monday to talk about the new bridge. " * 4 + "</p>"


@pytest.mark.parametrize("page", [
    f'<body><div class="no-sidebar"><h1>Bridge</h1>{PARAGRAPH}</div></body>',
    f'<body><div class="has-footer wide"><h1>Bridge</h1>{PARAGRAPH}</div><div class="site-footer">Imprint</div></body>',
    f'<article><h1 class="page-header">Bridge</h1>{PARAGRAPH}<div class="social-links">Tell others</div></article>',
    f'<header><h1>The Paper</h1></header><article><header><h1>Bridge</h1>by A. B.</header>{PARAGRAPH}'
    f'<div class="comments">{PARAGRAPH}</div></article>',
    f'<div class="widget"><h1>Bridge</h1>{PARAGRAPH}<div class="ad">Buy now</div></div>',
])
def test_class_names_do_not_cost_an_article(page):
    assert html_text.main_text(page) == "Bridge " + " ".join(PARAGRAPH[3:-4].split())


def test_sections_named_like_unwanted_parts_stay():
    page = f'<article><h1>Pay</h1>{PARAGRAPH}<section id="social-security"><h2>Later</h2>{PARAGRAPH}</section></article>'
    assert html_text.main_text(page).count("council") == 8


def test_symbols_that_are_no_letters_have_no_language(spark, docs):
    model = language.fit(docs)
    rows = [(1, "² ½ ③"), (2, "m²"), (3, "12 + 3")]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert [r.lang_pred == "und" for r in found] == [True, False, True]


def test_columns_of_any_name_come_through_every_stage(spark, docs, tmp_path):
    names = ["_key", "_cut", "_row_key", "_row", "_nth", "row", "a.b"]
    given = docs.select("*", *[F.concat(F.lit(f"{n} "), F.coalesce("row", F.lit(""))).alias(f"own {n}") for n in names]) \
        .drop("row").withColumnsRenamed({f"own {n}": n for n in names})
    given.write.parquet(str(tmp_path / "rows"))
    given = spark.read.parquet(str(tmp_path / "rows"))
    own = {r.row: tuple(r[n] for n in names) for r in given.collect()}
    for stage in (simhash.keep_one_of_each, substrings.without_repeats, mixing.mixed,
                  lambda d: language.keep_known(d, language.fit(docs))):
        kept = stage(given)
        assert kept.columns == given.columns
        assert kept.count() and all(tuple(r[n] for n in names) == own[r.row] for r in kept.collect())
