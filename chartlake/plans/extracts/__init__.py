"""Document extraction jobs, covering both the rows that feed gold and data that gold omits."""
