"""Graph convolutional network (GCN).

``network`` implements the per-layer computation. Three execution plans distribute it, with identical
results: ``sample_parallel`` for graphs small enough to replicate on every executor, ``halo_parallel``
for graphs that can be partitioned into regions, and its fallback ``node_parallel`` for all others.
``samples`` selects the plan, and ``training`` works with any of them.
"""
