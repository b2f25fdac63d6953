"""tagflow.sources"""
