"""Readers and writers: raw line tables and text files of counts, vectors and centroids."""
