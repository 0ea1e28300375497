"""Column expressions shared by the operators; all JVM-side except chi2_pvalue."""
