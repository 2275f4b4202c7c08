"""tripgraph: transit timetables and realtime feeds as graphs of triples, queried window by window on Spark.

Modules:
- ``sources``: timetable tables, capture logs, realtime snapshots, triple messages, N-Triples, engine results.
- ``functions``: column expressions for IRIs, literals, clock values and JSON triples.
- ``operators``: graph construction, windows, ordering, de-duplication, comparisons.
- ``plans``: the windowed graph-pattern queries and the batch jobs built on them.
- ``streaming``: the same queries over Structured Streaming sources.
- ``sinks``: facts, N-Triples, Turtle, RDF/XML, logs and messages as text.
"""
