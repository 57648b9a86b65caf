"""Jobs that prepare text corpora for language-model training.

Each module holds one operation with a general interface and, at its end, the job that
applies it to a folder of tables. Nothing else in ``lakeload`` depends on this package.
"""
