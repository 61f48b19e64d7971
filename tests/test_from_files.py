"""Training from CSV exports, and scoring with models that were saved without their feature list."""

from scorelane.plans import clinical
from scorelane.plans.from_files import clinical_records
from scorelane.sources import files, models
from scorelane.streaming import jobs


def test_stray_cells_become_null(spark, scratch):
    # Made-up records: a word among the diagnoses and ids makes those columns text.
    lines = ["id,thickness,size,shape,madh,epsize,bnuc,bchrom,nNuc,mit,class", "1,5,1,1,1,2, 1,3,1,1,2",
             "2,5,4,4,5,7,10,3,2,1,4", "3,oops,1,1,1,2,2,3,1,1,2", "4,1,1,1,1,2,?,3,1,1,2", "5,3,1,1,1,2,1,3,1,1,unknown",
             "x,8,10,10,8,7,10,9,7,1,4", "7,8,10,10,8,7,,9,7,1,4"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(scratch)
    rows = clinical.split_records(clinical_records(files.read_csv_inferred(spark, scratch))).collect()
    assert sorted((r["id"] or 0, r["bnuc"], r["class"]) for r in rows) == [(0, 10.0, 1.0), (1, 1.0, 0.0), (2, 10.0, 1.0)]


def test_models_saved_alone_predict_as_full_ones(spark, tiny, scratch):
    full, alone = {}, {}
    for name in ("logistic", "mlp", "kmeans"):
        model = jobs.build_job(spark, tiny, f"stream_{name}").model
        full[name], alone[name] = f"{scratch}/full/{name}", f"{scratch}/alone/{name}"
        models.save_model(spark, model, full[name])
        model.stages[1].write().save(alone[name])
    want = sorted(jobs.predict_topics(spark, tiny, full).collect())
    assert {r["model"] for r in want} == set(full)
    assert sorted(jobs.predict_topics(spark, tiny, alone).collect()) == want
