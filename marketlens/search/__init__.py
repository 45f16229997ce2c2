"""Similarity joins between *queries* and named *targets* without materializing candidate pairs.

``cells`` clusters similar targets into small cells and groups neighbouring cells into shards (the
``shelf`` column). ``routing`` uses the cell metadata in ``directory`` to select the cells that may
contain a query's results. ``tiles`` joins both sides on ``shelf`` in chunks of bounded size and
compares each query with only its selected cells. ``pairs`` and ``ranking`` emit only qualifying
matches. Neither side is broadcast or collected.
"""
