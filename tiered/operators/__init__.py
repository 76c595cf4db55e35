"""DataFrame-to-DataFrame operators; jobs in ``tiered.plans`` compose them."""
