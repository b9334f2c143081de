"""Session settings and the work folder."""

from folioflow.session import build_session, run_folder, shuffle_partitions_for, work_root


def test_shuffle_width_follows_input_size():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024 ** 4) == 819_200


def test_build_session_applies_the_sql_settings(spark):
    s = build_session()
    assert s.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert s.conf.get("spark.sql.session.timeZone") == "UTC"
    s.conf.set("spark.sql.shuffle.partitions", "8")


def test_run_folders_are_new_and_under_the_work_root(spark):
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(work_root(spark))
