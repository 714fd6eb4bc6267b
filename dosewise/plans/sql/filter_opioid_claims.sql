-- Parsed claim lines whose drug code is on the opioid list.
WITH
{{claim_steps}}
SELECT claim_year, part_file, pat_id, claimno, linenum, rectype, tos_flag, pos, conf_num, patstat, billtype, ndc, from_dt, to_dt, diag1, diag2, diag3, diag4, diag5, proc1, proc2, dayssup, qty, copay, pay_typ, prscbr_id, prscbr_gender, prscbr_yob, prscbr_zip3, specialty, pharm_blk, pharm_zip3, daw, allowed, paid, formulary, mail_order, refill_num, icd_flag FROM opioid_fills
