"""Web archives (WARC 1.1) with one gzip member per record.

Tasks open the files through Arrow, so the folder must be on a filesystem that Arrow can access from every executor:
a shared mount, S3, GCS or HDFS.
"""
