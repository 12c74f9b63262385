"""Token alignment of two tokenizers against a comparison of all byte ranges."""

import os
from collections import Counter

import pytest

from sensorlake.llm import alignment

COLUMNS = ["n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
#: Made up: markup and control characters, special tokens as text, scripts, very long and repeated texts.
TEXTS = [
    "Der schnelle braune Fuchs, naïve café 12345!", "<|endoftext|> </s> <s> <0x41>", "two  spaces\n\n\ttabs ", "日本語のテキスト 🙂🙂", "▁ drawn", "a\x00b\x85c",
    "", None, " ", "x" * 3000, "internationalization " * 500, "The same text.", "The same text.",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_tokens(files, text):
    """Ids and token bytes of both sides, from the tokenizers' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    one = Tokenizer.from_file(files[0])
    one.encode_special_tokens = True
    coded = one.encode(" " + text, add_special_tokens=False)
    alphabet = alignment.byte_alphabet()
    a = [(number, bytes(alphabet[c] for c in token)) for number, token in zip(coded.ids, coded.tokens, strict=True)]
    two = sentencepiece.SentencePieceProcessor(model_file=files[1])
    b = []
    for number in two.encode(text):
        piece = two.id_to_piece(number)
        b.append((number, bytes.fromhex(piece[3:5]) if piece.startswith("<0x") and len(piece) == 6 else piece.replace("▁", " ").encode()))
    return a, b


def brute_force(files, texts):
    found = []
    for text in texts:
        a, b = plain_tokens(files, text) if text else ([], [])
        whole = b" " + (text or "").encode()
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a = b = []
        ends_a, ends_b = ({sum(len(t) for _, t in side[: k + 1]): k for k in range(len(side))} for side in (a, b))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            groups.append(",".join(str(n) for n, _ in a[i: ends_a[end] + 1]) + "|" + ",".join(str(n) for n, _ in b[j: ends_b[end] + 1]))
            links.append((a[ends_a[end]][0], b[ends_b[end]][0]))
            i, j = ends_a[end] + 1, ends_b[end] + 1
        found.append((len(a), len(b), ";".join(groups), links))
    counts = Counter(link for *_, links in found for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(n_a, n_b, len(links), groups, len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links))
            for n_a, n_b, groups, links in found]


def aligned(spark, files, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string")
    return alignment.rate_links(alignment.align_tokens(docs, *files)).collect()


def test_equals_brute_force(spark, files):
    texts = [text for text in TEXTS if text is None or len(text) < 4000] + ["wort und word " * 40]
    found = aligned(spark, files, [(k, text, None) for k, text in enumerate(texts)])
    assert [tuple(row[c] for c in COLUMNS) for row in sorted(found, key=lambda r: r.doc_id)] == brute_force(files, texts)


def test_ids_may_be_null_or_repeated_and_the_table_empty(spark, files):
    found = aligned(spark, files, [(None, "one", "x"), (1, "one", None), (1, None, "x")])
    assert sorted(((r.doc_id, r.n_a) for r in found), key=str) == [(1, 0), (1, 1), (None, 1)]
    assert aligned(spark, files, []) == []


def test_a_long_text_of_one_character(spark, files):
    row, = aligned(spark, files, [(1, "=" * 300_000, None)])
    assert row.n_links == row.n_groups > 1000
