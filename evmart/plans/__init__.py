"""The jobs, as functions of DataFrames: cleaning, the warehouse build and its checks,
reports, analyses of registration lines and income history, exports, geography and modeling."""
