import tracemalloc

import numpy as np
import pyarrow as pa

from carelake.llm.batches import runs
from carelake.llm.toxicity import BUCKETS, ToxicityModel


def test_scoring_a_large_batch_of_texts_takes_little_memory():
    words = np.array([f"w{i}" for i in range(20_000)])
    rng = np.random.default_rng(1)
    texts = pa.array([" ".join(rng.choice(words, 2000)) for _ in range(900)])  # 12 MB
    model = ToxicityModel(np.zeros(BUCKETS), 0.0, 1.0, 0.0)
    tracemalloc.start()
    try:
        rows = sum(len(model.predict(texts.slice(*run))[0]) for run in runs(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 60_000_000
