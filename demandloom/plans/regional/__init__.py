"""Regional data for the farm supply chain: branch sales, towns, credit, harvests, crop prices."""
