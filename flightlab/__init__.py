"""flightlab: flight arrival-delay preparation, training and scoring on Spark.

The package turns raw on-time flight records (all text, as a header CSV is read) into
numeric feature tables, learns category dictionaries and a correlation-based feature
selection, tunes regression models with cross-validation and scores new departures,
in batch and as Structured Streaming jobs. Every step is a DataFrame transformation, so
Catalyst plans it and Spark distributes it; only aggregate rows and model parameters
reach the driver.

Layout:
  functions/  column expressions (number parsing, clock splitting, null spellings)
  sources/    raw scans, CSV and table sinks, saved dictionaries, models and run folders
  operators/  DataFrame -> DataFrame steps (cleaning, encoding, features, selection,
              splitting, imputation, vectors, models, metrics, profiling)
  plans/      end-to-end jobs built from the operators
  streaming/  incremental versions of the cleaning, feature and scoring jobs
"""

__version__ = "0.1.0"
