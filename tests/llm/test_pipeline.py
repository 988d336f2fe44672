import random

import corpus_pipeline


def test_stages_on_made_up_documents(spark, tmp_path):
    rng = random.Random(7)

    def prose(n=60):
        return " ".join("".join(rng.choices("aeioulnrstdm", k=rng.randint(2, 9))) for _ in range(n))

    texts = [prose() for _ in range(200)]
    toxic = {i for i in range(200) if i % 4 == 0}
    for i in toxic:  # made-up insult
        texts[i] += " grobzig grobzor"
    passage = prose(30)
    texts += [texts[1], texts[2].replace(" ", "\n"), texts[3] + " end", prose(300) + " " + passage + " tail", passage, None, ""]
    docs = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    for name, rows, schema in (
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", [(i, 1, int(i in toxic)) for i in range(160)], "doc_id long, quality int, toxic int"),
            ("benchmark", [(1, passage)], "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id: r for r in kept.collect()}
    want = {i for i in range(200) if i not in toxic} | {203, 205}
    # 202 is document 3 with a word more: a near copy only if few bits of its fingerprint differ.
    assert set(kept) - {202} == want
    assert passage not in kept[203].text and kept[203].text.endswith(" tail") and kept[203].n_chars == len(kept[203].text)
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in out.collect()} == set(kept) and "ids" in out.columns
