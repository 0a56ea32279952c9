"""Operations for preparing text corpora: deduplication, filtering, search, sharding and packing.

Each module holds one operation as functions over DataFrames; `queries` applies them, with
production parameters, to a folder of tables. Operations that run Python do so on Arrow
batches inside Spark tasks.
"""
