"""Words get different hashes even if they are built to collide."""

import pyarrow as pa

from tripyard.llm.word_hashes import word_hashes


def test_words_that_collide_under_powers_of_any_base():
    """Made-up words whose letters follow the parity of their places' bits; they differ everywhere."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    hashes, ends = word_hashes(pa.array([f"{one} {other}", other.upper(), "", "a A b"]))
    assert ends.tolist() == [0, 2, 3, 3, 6]
    assert hashes[0] != hashes[1] and hashes[1] == hashes[2] and hashes[3] == hashes[4] != hashes[5]
