"""Session settings the jobs are designed for on a large cluster.

The library never changes a session's settings; apply these when building the
session (``SparkSession.builder.config(map=CLUSTER_CONF)``) and adjust sizes
to the executors.
"""

CLUSTER_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join
    # partitions, switch to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Dimensions (sellers, products, the prefix-centre lookup) are broadcast when
    # their estimated scanned size is below this, and sort-merge joined beyond
    # it; facts never fit under it, so they are never broadcast.
    "spark.sql.autoBroadcastJoinThreshold": "128m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "128m",
    # Start shuffles wide and let adaptive execution coalesce them.
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming de-duplication keeps every order id: keep state on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Timestamps in the exports are wall-clock values.
    "spark.sql.session.timeZone": "UTC",
}
