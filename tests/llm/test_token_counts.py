"""Tests that the automaton's token counts match greedy longest-match-first tokenisation."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from jobmart.llm.token_counts import LongestMatchAutomaton, count_tokens
from tests.comparing import rows_of
from tests.llm.corpora import documents, sort_rows, with_edge_case_rows

pieces = st.sets(st.text("abé", min_size=1, max_size=5), max_size=12)


@settings(max_examples=500, deadline=None, database=None)
@given(pieces, pieces, st.lists(st.text("abé", min_size=1, max_size=14), min_size=5))
def test_counts_match_reference_wordpiece(initial_pieces, continuation_pieces, words):
    vocabulary = [
        "[UNK]",
        *initial_pieces,
        *(f"##{piece}" for piece in continuation_pieces),
    ]
    reference = WordPiece(
        {piece: n for n, piece in enumerate(vocabulary)}, unk_token="[UNK]"
    )
    automaton = LongestMatchAutomaton.of_word_pieces(vocabulary)
    for word in words:
        assert automaton.count(word.encode()) == sum(
            t.id > 0 for t in reference.tokenize(word)
        )


def test_document_counts_match_greedy_tokenisation(spark, piece_model, sample_texts):
    vocabulary = piece_model.pieces

    def count_greedy_tokens(word):
        start = num_tokens = 0
        while start < len(word):
            prefix = "" if start else " "
            match_lengths = (
                n
                for n in range(16, 0, -1)
                if prefix + word[start : start + n] in vocabulary
            )
            if not (length := next(match_lengths, word[start] in vocabulary)):
                return 0
            start, num_tokens = start + length, num_tokens + 1
        return num_tokens

    rows = with_edge_case_rows(sample_texts[:60] + ["unbroken" * 5000])
    expected = []
    for doc_id, text in rows:
        counts = [
            count_greedy_tokens(word.decode()) for word in (text or "").encode().split()
        ]
        expected.append(
            (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        )
    automaton = LongestMatchAutomaton.of_piece_model(piece_model)
    assert rows_of(count_tokens(documents(spark, rows), automaton)) == sort_rows(
        expected
    )
    assert rows_of(count_tokens(documents(spark, [(1, None)]), automaton)) == [
        (1, 0, 0, 0)
    ]
    assert rows_of(count_tokens(documents(spark, []), automaton)) == []
