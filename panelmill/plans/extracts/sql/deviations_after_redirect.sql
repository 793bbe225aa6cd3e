-- Redirecting leaves each variable one target, so only the columns remain.
SELECT * FROM ${majority_deviations} WHERE false
