"""Readers and writers: node tables, the warehouse snapshot store and database files."""

from nodestar.sources.nodes import (NodeNotFound, NodeStore, NodeUnreadable, TolerantScan,
                                    tag_source_node, union_by_name)

__all__ = ["NodeNotFound", "NodeStore", "NodeUnreadable", "TolerantScan", "tag_source_node",
           "union_by_name", "as_store"]


def as_store(spark, root, layout: str = "table") -> NodeStore:
    """A NodeStore for ``root`` (a folder of node tables) or ``root`` itself."""
    if isinstance(root, NodeStore):
        return root
    return NodeStore(spark, str(root), layout=layout)
