"""Queries on labelled datasets: conversion, anomaly detection and detector comparison."""
