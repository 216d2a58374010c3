"""Word counting, top-word ranking and seeded k-means as Spark DataFrame jobs.

The package is organised by layer:

* ``functions``  column expressions: text normalisation, number parsing, vector maths;
* ``sources``    readers and writers for raw text lines, count files, vector files and
                 centroid files;
* ``operators``  table-level operators (tokenize, word count, top counts, assignment,
                 k-means steps and loops);
* ``plans``      complete jobs over stored tables, one function per job;
* ``streaming``  Structured Streaming versions of the counting jobs.
"""

__version__ = "0.1.0"
