"""Readers and writers: text lines, whole files, SequenceFile, Avro and Parquet."""
