"""surtidor: Spark jobs that turn fuel-station feeds into typed, checked warehouse tables.

The package reads the landed station, price and permit-report feeds, flattens them with
DataFrame expressions, checks them against the declared table constraints and publishes
full-refresh snapshots. On top of the staged data it keeps current and historical views of
stations and prices and the price analytics built on them.

Subpackages:
    functions  -- column expressions (parsing, text normalisation, geometry, time)
    sources    -- table readers, XML feed parsing, landing files, report pages
    operators  -- the DataFrame transformations, one module per subject
    sinks      -- Parquet snapshots, table creation and atomic replacement
    plans      -- end-to-end dataflows and the ``(spark, folder)`` job entry points
    streaming  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
