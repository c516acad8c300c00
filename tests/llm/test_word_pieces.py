from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from costloom.llm.queries import PIECE_FILE, word_piece_counts
from costloom.llm.texts import sizes_to_offsets, code_points
from costloom.llm.vocabularies import resolve_tokenizer_path, read_word_pieces
from costloom.llm.word_pieces import WordPieceCounter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_table_rows,
    values_by_id,
)


def count_greedy_pieces(word: str, vocab: set[str]) -> int | None:
    count = 0
    while word:
        match_ends = [
            end
            for end in range(1, len(word) + 1)
            if "##" * bool(count) + word[:end] in vocab
        ]
        if not match_ends:
            return None
        word, count = word[max(match_ends) :], count + 1
    return count


def library_counts(texts: list[str | None], vocab: set[str]) -> list[tuple]:
    token_ids = {piece: token_id for token_id, piece in enumerate(["[UNK]", *vocab])}
    tokenizer = Tokenizer(
        models.WordPiece(token_ids, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encodings = [tokenizer.encode(text or "") for text in texts]
    return [
        (len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0))
        for encoding in encodings
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    *[st.sets(st.text("ab", min_size=1, max_size=5), max_size=12)] * 2,
    st.text("ab", min_size=1, max_size=14),
)
def test_automaton_counts_equal_greedy_longest_match(
    initial_pieces, continuation_pieces, word
):
    vocab = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    assert WordPieceCounter(vocab).pieces_in(word) == count_greedy_pieces(word, vocab)


@settings(max_examples=100, deadline=None, database=None)
@given(*[st.sets(st.text("a🙂", min_size=1, max_size=5), max_size=12)] * 2)
def test_vectorized_counts_equal_greedy_longest_match(
    initial_pieces, continuation_pieces
):
    vocab = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    words = [
        "a🙂" * 40,
        *(
            "".join(word)
            for length in range(1, 10)
            for word in product("a🙂", repeat=length)
        ),
    ]
    offsets = sizes_to_offsets([len(word) for word in words])
    counts = WordPieceCounter(vocab).pieces_between(
        code_points("".join(words)), offsets[:-1], offsets[1:]
    )
    assert counts.tolist() == [count_greedy_pieces(word, vocab) or 0 for word in words]


def test_batch_without_words_returns_zero_counts(spark):
    assert (
        values_by_id(
            make_documents(spark, [None, "", " "]),
            WordPieceCounter(["a"]).count("text"),
        )
        == [(0, 0, 0)] * 3
    )


def test_failure_links_pop_multiple_pieces_and_word_length_is_unbounded():
    counter = WordPieceCounter(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [counter.pieces_in(word) for word in ("abcdz", "abcdx", "abcd", "b")] == [
        4,
        1,
        None,
        None,
    ]
    assert counter.pieces_in("a" + "bc" * 200_000) == 400_001


def test_counts_match_tokenizers_library_on_edge_cases(spark, tmp_path):
    vocab = [
        "a",
        "ab",
        "##a",
        "##aaa",
        "Two",
        "wor",
        "##ds",
        "!",
        "没有",
        "##空格的文字",
        "é",
        "##cole",
        "#",
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(vocab) + "\n", encoding="utf-8")
    counts = WordPieceCounter(read_word_pieces(tmp_path / "vocab.txt")).count("text")
    docs = make_documents(spark, texts := [*EDGE_CASE_TEXTS, "##a a##a", "a", None])
    assert values_by_id(docs, counts) == library_counts(texts, set(vocab))
    assert docs.limit(0).select(counts).collect() == []


def test_counts_match_tokenizers_library_on_sample_documents(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    expected = library_counts(
        [doc["text"] for doc in docs],
        read_word_pieces(resolve_tokenizer_path(PIECE_FILE)),
    )
    actual = {
        row.doc_id: row[1:] for row in word_piece_counts(spark, sample_dir).collect()
    }
    assert actual == {doc["doc_id"]: counts for doc, counts in zip(docs, expected)}
