"""Helpers for measuring the scan and shuffle metrics of Spark actions."""


def measure_shuffle_rows(spark, action):
    """Run ``action()`` and return the number of shuffle records written."""
    return sum(stage.shuffleWriteRecords() for stage in _capture_stages(spark, action))


def measure_shuffle_bytes(spark, action):
    """Run ``action()`` and return the number of shuffle bytes written, after compression."""
    return sum(stage.shuffleWriteBytes() for stage in _capture_stages(spark, action))


def measure_input_rows(spark, action):
    """Run ``action()`` and return the number of rows read from files."""
    return sum(stage.inputRecords() for stage in _capture_stages(spark, action))


def _capture_stages(spark, action):
    previous_stages = _get_stages_by_id(spark)
    action()
    return [
        stage
        for stage_id, stage in _get_stages_by_id(spark).items()
        if stage_id not in previous_stages
    ]


def _get_stages_by_id(spark):
    context = spark._jsc.sc()
    gateway = spark.sparkContext._gateway
    context.listenerBus().waitUntilEmpty()
    stages = context.statusStore().stageList(
        None, False, False, gateway.new_array(gateway.jvm.double, 0), None
    )
    stage_array = gateway.jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        stages
    ).toArray()
    return {stage.stageId(): stage for stage in stage_array}
