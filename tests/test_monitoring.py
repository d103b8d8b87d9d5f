import datetime as dt

from payrisk.operators import monitoring

T = dt.datetime(2026, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    data = [(f"e{i}", T + dt.timedelta(minutes=i), et, ("p", "pipe", upd, flow), det)
            for i, (et, upd, flow, det) in enumerate(rows)]
    return spark.createDataFrame(
        data, "event_id string, timestamp timestamp, event_type string, "
              "origin struct<pipeline_id:string, pipeline_name:string, update_id:string, flow_name:string>, "
              "details string")


def test_layers_and_counts(spark):
    # Event rows are made up for the test, including invalid and truncated details.
    rows = [
        ("flow_progress", "u1", "transactions", '{"flow_progress": {"status": "COMPLETED", "metrics": {"num_output_rows": 5}}}'),
        ("flow_progress", "u1", "transactions", '{"flow_progress": {"status": "COMPLETED", "metrics": {"num_output_rows": "7"}}}'),
        ("flow_progress", "u1", "x.bronze.transactions_raw", '{"flow_progress": {"metrics": {"num_output_rows": -1}}}'),
        ("flow_progress", "u1", "silver_users", '{"flow_progress": {"status": "COMPLETED", "metrics": {}}}'),
        ("flow_progress", "u1", "gold_daily", '{"flow_progress": {"status": "FAILED", "metrics": {"num_output_rows": 3'),
        ("flow_progress", "u1", "dim_merchant", None),
        ("user_action", "u1", "transactions", '{"flow_progress": {"metrics": {"num_output_rows": 100}}}'),
        ("update_progress", "u1", None, '{"update_progress": {"state": "RUNNING"}}'),
        ("update_progress", "u1", None, '{"update_progress": {"state": "COMPLETED"}}'),
    ]
    ev = _events(spark, rows)
    got = {(r.layer, r.dataset_name): r.processed_records for r in monitoring.records_by_layer(ev).collect()}
    assert got == {("Bronze", "transactions"): 12, ("Other", "x.bronze.transactions_raw"): -1,
                   ("Silver", "silver_users"): None, ("Gold", "gold_daily"): None, ("Other", "dim_merchant"): None}
    s = monitoring.run_summary(ev).first()
    assert (s.final_state, s.flows_completed, s.flows_failed, s.output_rows) == ("COMPLETED", 3, 0, 12)


def test_expectations(spark):
    det = ('{"flow_progress": {"status": "COMPLETED", "data_quality": {"expectations": ['
           '{"name": "r1", "passed_records": 5, "failed_records": 1}, {"passed_records": 9}, '
           '{"name": "r1", "passed_records": "2", "failed_records": 0}]}}}')
    ev = _events(spark, [("flow_progress", "u", "silver_users", det), ("flow_progress", "u", "silver_users",
                                                                        '{"flow_progress": {"status": "COMPLETED"}}')])
    assert monitoring.quality_expectations(ev).count() == 1
    r = monitoring.expectation_failures_daily(ev).collect()
    assert [(x.rule, x.passed_records, x.failed_records, x.events) for x in r] == [("r1", 7, 1, 2)]
