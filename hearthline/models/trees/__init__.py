"""Random forests and gradient-boosted trees, trained on histograms that Spark aggregates over all training rows.

MLlib shuffles a full histogram for every forest node, regardless of its row count. With hundreds of deep trees, that
overhead dominates the run time. Here a forest shuffles a node's rows instead when they are smaller than its histograms.

This is the only package that uses RDDs: training makes hundreds of passes over the same cached blocks, and query
planning would cost more than each pass itself.
"""
