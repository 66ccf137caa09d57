"""Jobs that prepare large text corpora for training language models.

Each module holds one operator with a general DataFrame interface and one query function
``(spark, data_folder) -> DataFrame`` that applies it to a whole table. Nothing else in the
package depends on this subpackage.
"""
