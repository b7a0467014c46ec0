from custodia.session import WORK_ROOT_CONF, run_folder, settings_for_input, shared_root


def test_settings_scale_with_input():
    small = settings_for_input(10 * 1024 ** 2)
    assert small["spark.sql.shuffle.partitions"] == "1"
    big = settings_for_input(100 * 1024 ** 4)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (256 * 1024 ** 2))
    assert big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == big["spark.sql.shuffle.partitions"]


def test_shared_root_prefers_the_work_root_setting(spark, workdir):
    before = spark.conf.get(WORK_ROOT_CONF, None)
    try:
        spark.conf.set(WORK_ROOT_CONF, workdir + "/")
        assert shared_root(spark) == workdir
        a, b = run_folder(spark, "job"), run_folder(spark, "job")
        assert a != b and a.startswith(workdir + "/job/")
    finally:
        if before is None:
            spark.conf.unset(WORK_ROOT_CONF)
        else:
            spark.conf.set(WORK_ROOT_CONF, before)


def test_shared_root_defaults_to_the_checkpoint_folder(spark):
    assert shared_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/") + "/custodia"
