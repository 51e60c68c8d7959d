"""Physical plans: day tables are broadcast, the fact table is read by month, and no
row-at-a-time Python runs in the jobs."""

import os

from bakeline import jobs
from bakeline.operators import conform
from bakeline.sources import fact_table

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_day_tables(spark):
    from bakeline.operators import weather
    t = jobs.TableSet(spark, data_dir("sf0.001"))
    applied = weather.apply_weather(t.daily_items_sale, weather.daily_weather(t.weather_fetches))
    plan = _plan(applied)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    plan = _plan(jobs.refresh_day_flags(spark, data_dir("sf0.001")))
    assert "BroadcastExchange" in plan


def test_no_row_at_a_time_python(spark):
    for job in (jobs.parse_sales, jobs.item_day_weather, jobs.daily_weather, jobs.run_state):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "BatchEvalPython" not in plan


def test_scans_prune_columns(spark):
    plan = _plan(jobs.run_state(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<job_id:string,seq:bigint,ts:timestamp,event:string,value:string>" in plan
    plan = _plan(jobs.days_missing_weather(spark, data_dir("sf0.001")))
    assert "item_name" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_writing_the_table_again_gives_the_same_rows(spark, workdir):
    path = os.path.join(workdir, "again")
    source = jobs.TableSet(spark, data_dir("odd")).daily_items_sale
    fact_table.create_sales_table(spark, path)
    fact_table.write_sales_table(source, path)
    first = sorted(fact_table.read_sales_table(spark, path).collect(), key=repr)
    fact_table.write_sales_table(source, path)
    again = sorted(fact_table.read_sales_table(spark, path).collect(), key=repr)
    assert len(first) == source.count()
    assert again == first
    assert {p.split("=")[0] for p in os.listdir(path) if "=" in p} == {"sale_month"}


def test_sales_are_read_without_the_raw_lines(spark):
    t = jobs.TableSet(spark, data_dir("sf0.001"))
    batch = jobs.ingest.prepare_uploads(t.upload_files, t.upload_lines)
    assert batch.sales.inputFiles() == []


def test_large_splits_are_parsed_by_more_tasks(spark, monkeypatch):
    lines = jobs.TableSet(spark, data_dir("sf0.01")).upload_lines
    monkeypatch.setattr(jobs.uploads, "LINES_PER_TASK", 1_000)
    assert jobs.uploads.data_lines(lines).rdd.getNumPartitions() >= lines.count() / 1_000


def test_quantities_are_parsed_once(spark):
    t = jobs.TableSet(spark, data_dir("sf0.001"))
    sales = conform.conform_uploads(t.upload_files, t.upload_lines)[2]
    assert "[eE][+-]" not in _plan(sales.select("quantity"))
