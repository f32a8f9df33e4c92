import random
import tracemalloc

from cardsieve.sources.files import FileSystem


def test_model_sized_file_round_trips_with_bounded_write_memory(spark, folder):
    fs = FileSystem(spark, folder)
    content = random.Random(1).randbytes(5_000_001)
    tracemalloc.start()
    try:
        fs.create(f"{folder}/nodes", content)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * len(content)
    assert fs.read(f"{folder}/nodes") == content
    fs.create(f"{folder}/empty", b"")
    assert fs.read(f"{folder}/empty") == b""
