"""Jobs over the stored tables: each reads its inputs from a data folder and
returns the result DataFrame; ``run_*`` variants also write their outputs."""
