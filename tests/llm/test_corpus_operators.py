"""Corpus operators against brute-force versions, on small texts made up for the tests."""

import os
import random
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from sensorlake.llm import decontamination, html_text, language, lines, near_duplicates, packing, quality, url_filter
from sensorlake.llm.components import connected_components
from sensorlake.llm.texts import TextBatch

DOCS = "doc_id long, text string, score string"
ODD = [(1, None, "x"), (2, "", "x"), (3, " \n\t", None), (4, "one", "x"), (4, "one", "x"), (None, "no id here", "x"), (5, "é" * 5000, "x")]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


def test_words_split_on_ascii_white_space_only():
    texts = ["a\xa0b c", None, "", "\x0b x\n", "ü"]
    batch = TextBatch(pa.array(texts))
    assert np.diff(batch.word_offsets()).tolist() == [len((t or "").encode().split()) for t in texts]


def test_counts_match_plain_python():
    rng = random.Random(1)
    texts = ["\n".join(" ".join(rng.choice(["a", "bb", "c|", "é#"]) for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(1, 9))) for _ in range(200)]
    counts = quality.text_counts(TextBatch(pa.array(texts)))
    for k, text in enumerate(texts):
        words = text.split()
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(3)}
        full = [x for x in text.split("\n") if x.split()]
        want = [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(full) - len(set(full)), len(repeated)]
        assert [int(v[k]) for v in counts.values()] == want


def test_cascade_verdict_does_not_depend_on_order():
    texts = pa.array([prose(k, 60) for k in range(20)] + ["%%% " * 60, "WORD!! " * 60])
    passed = [(quality.cascade(texts, rules) < 0).tolist() for rules in (quality.RULES, quality.RULES[::-1])]
    assert passed[0] == passed[1] == [True] * 20 + [False] * 2


def test_main_text_drops_page_furniture():
    page = """<html><head><title>T</title></head><body><div class="cookie-notice">We use cookies</div><nav><a href=x>Home</a></nav>
      <div><h1>Fish &amp; chips</h1><p>Some <b>bold</b> words<p>and more.<aside>Buy</aside></div>
      <div id="comments"><p>Nice one, thank you very much!</div><footer>Us</footer>"""
    costs = {"p": 0.1, "b": 0.1, "h1": 0.1, "div": 2.7}
    assert html_text.main_text(page, costs) == "Fish & chips Some bold words and more."
    assert html_text.main_text("<nav>only a menu</nav>", costs) == ""


def test_main_text_keeps_tables_and_wrappers_named_after_a_sidebar():
    costs = {"p": 0.1, "h1": 0.1, "div": 2.7}
    page = '<div class="layout with-sidebar no-nav"><div class="sidebar">Links and more links</div><p>This is the article text.</div>'
    assert html_text.main_text(page, costs) == "This is the article text."
    page = "<article><h2>Prices</h2><table><tr><td>Tea</td><td>2</td></tr><tr><td>Cake</td><td>3</td></tr></table><p>All prices are in coins here.</article>"
    assert html_text.main_text(page, costs) == "Prices Tea 2 Cake 3 All prices are in coins here."


def test_code_lengths_are_exact():
    """Probabilities of all bytes after a context, escapes included, never exceed one."""
    texts = pa.array(["abab abac", "the cat"])
    strings, counts = np.unique(language.coded_bytes(TextBatch(texts)), return_counts=True)
    model = language.build_model(["xx"], strings, np.zeros(len(strings), int), counts)
    after = (np.uint32(int.from_bytes(b"aba", "big")) << np.uint32(8)) | np.arange(256, dtype=np.uint32)
    assert 0.5 < np.exp2(-model.bits(after)[:, 0].astype(float)).sum() <= 1.0001


def test_language_and_odd_rows(spark):
    rows = [(k, ("der hund und die katze " if k % 2 else "the dog and the cat ") * 3, "de" if k % 2 else "en") for k in range(40)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = language.identify_languages(spark.createDataFrame([*ODD, (9, "die katze", "x"), (10, "123", "x")], DOCS), model).collect()
    by_id = {r.doc_id: r.lang_pred for r in found}
    assert len(found) == len(ODD) + 2 and by_id[9] == "de" and by_id[1] == by_id[2] == by_id[10] == "und"


def test_only_texts_without_a_letter_have_no_language(spark):
    rows = [(1, "the dog", None), (2, "ok", None), (3, "猫", None), (4, "12 + 3", None), (5, "", None), (6, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_wordless(spark, docs, "").collect()) == [1, 2, 3]


def test_language_stage_identifies_every_text(spark):
    rows = [(k, ("der hund und die katze " if k % 2 else "the dog and the cat ") * 3, "de" if k % 2 else "en") for k in range(40)]
    rows += [(40, "die katze und der hund", None), (41, "the cat and the dog", "de"), (42, "12 + 3", "en"), (43, None, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.drop_wordless(spark, docs, "")
    assert found.schema == docs.schema
    assert {r.doc_id: r.lang for r in found.collect()} == {k: "en" if k == 41 or k < 40 and k % 2 == 0 else "de" for k in range(42)}


def test_first_fit_decreasing_matches_brute_force():
    rng = random.Random(3)
    lengths = np.array([rng.randint(1, 100) for _ in range(300)])
    room, want = [], {}
    for k in sorted(range(300), key=lambda k: -lengths[k]):
        b = next((b for b, r in enumerate(room) if r >= lengths[k]), len(room))
        room += [100] * (b == len(room))
        room[b] -= lengths[k]
        want[k] = b
    assert packing.first_fit(lengths, 100).tolist() == [want[k] for k in range(300)]


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Don't stop, it's 3.14!", "a <|endoftext|> b", "“Quoted”. É!", None, "", "x " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.cut_documents(docs, file, 2, length=16).collect()
    for k, text in enumerate(texts):
        want = Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == np.array(want, "<u4").tobytes()
        assert zlib.crc32(own[0].ids) >= 0 and all(p.doc_tokens == len(want) for p in own)


def test_words_are_encoded_a_few_at_a_time():
    sizes = []

    class Lengths:  # stands in for a tokenizer: a word's only id is its length
        def encode_batch_fast(self, words, add_special_tokens):
            sizes.append(len(words))
            return [SimpleNamespace(ids=[len(word)]) for word in words]

    coder = object.__new__(packing.WordTokenizer)
    coder.tokenizer = Lengths()
    coder._forget()
    for first in (0, 4000):  # the second text has new words and known ones
        words = [str(k) + "x" * (k % 5) for k in range(first, first + 9000)]
        ids, offsets = coder.encode(pa.array([" ".join(words), ""]))
        assert ids.tolist() == [len(word) for word in words] and offsets.tolist() == [0, 9000, 9000]
    assert max(sizes) <= packing.ENCODED_WORDS


def test_near_duplicates_with_odd_rows(spark):
    base = prose(1, 100)
    rows = [*ODD, (20, base, "x"), (21, base.upper(), "x"), (22, base + " one more", "x"), (23, prose(2, 100), "x")]
    found = {r.doc_id: r for r in near_duplicates.find_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[k].component_id for k in (20, 21, 22, 23)] == [20, 20, 20, 23]
    assert found[1].n_shingles == 0 and found[1].kept and found[4].n_shingles == 1 and found[None].kept
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(map(str, [1, 2, 3, 4, 5, None, 20, 23]))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(30)] + [(50, 40)], "a long, b long")
    assert {r.id: r.component for r in connected_components(links).collect()} == {**dict.fromkeys(range(31), 0), 40: 40, 50: 40}


def test_reordered_benchmark_passage_is_found(spark):
    one, two = prose(5, 12), prose(6, 12)
    docs = spark.createDataFrame([*ODD, (7, f"{prose(7, 30)} {two} {prose(8, 5)} {one}", "x"), (8, prose(9, 80), "x")], DOCS)
    items = spark.createDataFrame([(1, f"{one} {two}"), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.find_benchmark_text(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in found] == [(7, 1, 1.0)]
    assert decontamination.drop_contaminated(docs, items).count() == docs.count() - 1


def test_repeated_lines_go_but_the_first(spark):
    line = prose(11, 20)
    rows = [*ODD, (10, f"{line}\nshort", "x"), (11, f"own {prose(12, 9)}\n{line}\nshort", "x"), (12, line[:30] + "#" + line[30:], "x")]
    found = {r.doc_id: r for r in lines.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[10].removed_lines == 0 and found[11].text == f"own {prose(12, 9)}\nshort"
    assert found[12].text == "" and found[1].text is None and found[5].score == "x"


def test_lines_with_a_changed_word_go(spark):
    words, many = prose(14, 12).split(), prose(15, 90).split()
    texts = [words, [*words[:5], "replaced", *words[6:]], [*words[:9], "inserted", *words[9:]], words[1:], [*words[:2], "two", *words[3:8], "words", *words[9:]],
             many, [*many[:10], "one", *many[11:50], "two", *many[50:70], *many[71:]]]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in lines.remove_repeated_lines(docs).collect() if r.removed_lines} == {1, 2, 3, 6}


def test_short_lines_of_their_own_keep_a_document(spark):
    licence = prose(13, 20)
    texts = [f"Home\n{licence}", f"roses are red\n{licence}\nviolets are blue", f"{licence}\nHome", f"***\n{licence}", f"{licence}\n你好"]
    docs = spark.createDataFrame([(k, text, len(text)) for k, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left == {0: texts[0], 1: "roses are red\nviolets are blue", 4: "你好"}


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://A.Example.com/en/1?x", "example.com/en/", "block"), ("https://www.example.com/en/", "www.example.com/en/", "allow"),
    ("http://x.com", None, "allow"), ("http://x.com/", "com/", "allow"), ("http://evil.org/x.com/", None, "allow"),
    ("http://m.free-bets.org/a", None, "block"), (None, None, "allow"), ("no scheme", None, "allow"),
])
def test_url_verdicts(spark, url, rule, verdict):
    rules = [url_filter.SiteRule("allow", "com"), url_filter.SiteRule("block", "example.com", "/en/"), url_filter.SiteRule("allow", "www.example.com", "/en/")]
    found = url_filter.filter_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), rules).first()
    assert (found.rule, found.verdict) == (rule, verdict)


def test_large_group_of_near_copies_equals_brute_force(spark):
    # Made-up words: 150 copies of one text, each with a few words changed, so many pairs lie around the threshold.
    draw = random.Random(5)
    base = [f"w{k}" for k in range(120)]
    texts = {n: [f"x{n}-{k}" if draw.random() < 0.02 else word for k, word in enumerate(base)] for n in range(150)}
    sets = {n: {tuple(words[k: k + 5]) for k in range(len(words) - 4)} for n, words in texts.items()}
    component = {n: n for n in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {n: low if c == high else c for n, c in component.items()}
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in texts.items()], "doc_id long, text string")
    found = near_duplicates.find_near_duplicates(docs).collect()
    assert {row.doc_id: row.component_id for row in found} == component
    assert len(set(component.values())) > 1


def test_pairs_in_a_family_under_the_threshold_are_found(spark):
    # Made-up words: 200 texts that share a template, all under the threshold, and 4 pairs above it.
    def text(n, own):
        return [f"t{k}" for k in range(170)] + own

    texts = {n: text(n, [f"x{n}-{k}" for k in range(30)]) for n in range(200)}
    texts |= {200 + n: text(n, texts[n][170:182] + [f"y{n}-{k}" for k in range(18)]) for n in range(4)}
    sets = {n: {tuple(words[k: k + 5]) for k in range(len(words) - 4)} for n, words in texts.items()}
    pairs = {(b, a) for a in sets for b in range(a) if len(sets[a] & sets[b]) >= 0.81 * len(sets[a] | sets[b])}
    assert pairs == {(n, 200 + n) for n in range(4)}
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in texts.items()], "doc_id long, text string")
    found = near_duplicates.find_near_duplicates(docs, 81).collect()
    assert {(row.component_id, row.doc_id) for row in found if not row.kept} == pairs


def test_lines_of_many_words_and_a_column_named_like_a_helper(spark):
    long = " ".join(f"w{k}" for k in range(100_000))
    docs = spark.createDataFrame([(1, long, 7), (2, long.replace("w500 ", "other "), 8)], "doc_id long, text string, _removed long")
    found = lines.remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r.removed_lines, r._removed, len(r.text)) for r in found] == [(0, 7, len(long)), (1, 8, 0)]


def test_every_line_within_the_allowed_edits_goes(spark):
    """Random lines and copies with as many edits as allowed, at both ends of the length classes too."""
    rng = random.Random(3)
    rows = []

    def edited(items, count, new):
        items = list(items)
        for _ in range(count):
            at = rng.randrange(len(items))
            items[at: at + rng.randrange(2)] = rng.choice([[], [new()]])
        return items

    def word():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))

    for k, size in enumerate([5, 6, 7, 8, 15, 16, 38, 40, 41, 43, 60, 79, 80, 81, 82, 83, 90, 128, 131] * 4):
        line = [word() for _ in range(size)]
        allowed = min(size // 40 + 1, 3)
        copy = edited(line, allowed, word)
        if min(len(copy) // 40 + 1, 3) < allowed:  # a shorter copy may allow less
            copy = edited(line, allowed - 1, word)
        rows += [(2 * k, " ".join(line)), (2 * k + 1, " ".join(copy))]
    for k in range(200, 260):
        line = " ".join(word() for _ in range(k // 20))
        rows += [(2 * k, line), (2 * k + 1, "".join(edited(line, 1, lambda: "#")))]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.removed_lines} == {i for i, _ in rows if i % 2}
