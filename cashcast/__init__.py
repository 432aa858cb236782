"""cashcast: cash-demand planning for a network of cash machines, on Spark.

The package turns raw settlement batches, a dated machine master sheet, daily
macro/risk indicators, cash-in-machine snapshots and raw landing files into a
clean daily panel, calendar and lag features, profiles, forecasts and refill
policies.  Every job is a Spark DataFrame plan; pandas appears only inside
Arrow-batched tasks where a per-group loop is unavoidable.

Layout:
    functions/  column expressions (machine ids, numeric text, calendar)
    sources/    table readers, landing-file parsing, table writers
    operators/  DataFrame -> DataFrame building blocks
    models/     MLlib forest training, scoring and persistence
    plans/      end-to-end jobs, one per published result, taking
                (spark, source_dir)
    streaming/  Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
