import pyarrow as pa

from letterlake.llm.batches import EncodedWords


def test_word_split_ignores_buffer_bytes_after_last_text():
    # The synthetic invalid byte simulates stale data left in a reused buffer.
    offsets = pa.array([0, 4], pa.int32()).buffers()[1]
    data = pa.py_buffer(b"a b \xff")
    words = EncodedWords.of(
        pa.Array.from_buffers(pa.string(), 1, [None, offsets, data])
    )
    assert (words.distinct.to_pylist(), words.owners.tolist()) == (["a", "b"], [0, 0])
