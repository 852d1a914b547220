"""Maximum inner product search: find the candidates with the highest dot product for each query vector.

Vectors are ``(id, features)`` rows. Sparse vectors also have ``terms``, the dimension of each value,
and must be non-negative with unit norm. Scores are computed by matrix multiplication within tasks,
and only qualifying matches are emitted as rows.

- ``exact`` is the entry point. It broadcasts small candidate sets, and tiles or indexes large ones.
- ``shortlists`` and ``hashing`` implement approximate search.
- ``terms`` indexes sparse vectors by assigning each to a set of *cells*.
- ``cells`` shuffles vectors into *tiles* of bounded size, and ``kernel`` scores a tile within a task.
"""
