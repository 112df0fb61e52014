FROM reconciled
