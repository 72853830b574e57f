"""Column expressions shared by the checks and reports. All run in the JVM, without Python UDFs."""
