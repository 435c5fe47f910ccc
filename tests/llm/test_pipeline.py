"""The corpus pipeline from raw documents to token ids."""

from __future__ import annotations

import os

import sentencepiece

import corpus_pipeline


def test_pipeline_runs_from_documents_to_tokens(spark, sf0001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    found = corpus_pipeline.run(spark, sf0001).collect()
    kept = {r.doc_id: r.tokens for r in found}
    assert len(kept) > len(docs) / 2 and set(kept) <= set(docs)
    assert sum(quality.get(i) == 0 for i in kept) < 0.1 * len(kept)
    texts = [docs[i].text for i in kept]
    assert len(set(texts)) == len(texts)  # of equal texts one stays
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    unmasked = [i for i in kept if library.decode(kept[i]) == docs[i].text]
    assert len(unmasked) > len(kept) / 2
    assert all(kept[i] == library.encode(docs[i].text) for i in unmasked)
