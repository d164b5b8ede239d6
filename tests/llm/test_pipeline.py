"""The whole way from documents to packed sequences, on small made-up tables."""

import random

import corpus_pipeline
from zonal.llm.tokens import word_tokenizer_file


def test_documents_become_sequences(spark, tmp_path):
    from tokenizers import Tokenizer

    r = random.Random(6)
    text = lambda n: " ".join("".join(r.choice("abcdefgh") for _ in range(r.randrange(3, 8))) for _ in range(n))
    passage = text(20)
    texts = [text(100) for _ in range(60)]
    rows = [(k, t, "en", "web") for k, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "web"), (None, texts[1], "en", "web"), (1, texts[2] + " " + passage, "en", "web"),
             (101, f"{texts[3]} {text(100)} {passage}", "en", "web"), (102, None, None, None)]
    schema = "doc_id long, text string, lang string, source string"
    items = spark.createDataFrame([("item", passage)], "item_id string, text string")
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    for name, docs in ("full", rows), ("empty", []):
        spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        items.write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    ids = {x.doc_id for x in found}
    assert set(range(2, 60)) - ids <= {2, 3} and {100, 102, None}.isdisjoint(ids)
    # A text without copies or passages arrives whole, with its end id.
    assert sum(x.length for x in found if x.doc_id == 9) == len(tokenizer.encode(texts[9], add_special_tokens=False).ids) + 1
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
